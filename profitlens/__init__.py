"""Order-profitability analytics on Spark.

The package turns an online bookseller's backend exports (orders, ordered title
lines, physical units, parcels) and carrier invoice lines into a per-order profit
and loss, then builds period comparisons, rankings, profit bridges, loss
attribution and data-quality audits on top of it.  Every operator takes and
returns DataFrames and is built from Spark's own functions, so Catalyst prunes,
pushes down and plans the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
