"""DataFrame-in, DataFrame-out operators of the profitability model."""
