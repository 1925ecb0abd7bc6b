"""Index of the DuckDB reference queries kept beside the operators.

Each query restates an operator's rule in plain SQL over the raw tables; the
test suite runs them in DuckDB and compares their results with the Spark jobs.
"""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    from profitlens.operators import (
        allocation, controls, dimensions, facts, fx, losses, matching, metrics, periods, quality, ranking)
    from profitlens.sources import invoices, items, orders, parcels
    queries = {
        "load_order_exports": orders.LOAD_ORDER_EXPORTS_SQL,
        "conform_parcels": parcels.CONFORM_PARCELS_SQL,
        "ingest_carrier_invoices": invoices.INVOICE_LINES_SQL,
        "profile_invoice_feeds": invoices.PROFILE_INVOICE_FEEDS_SQL,
        "match_invoice_lines": matching.MATCH_INVOICE_LINES_SQL,
        "retained_parcel_cost": matching.RETAINED_PARCEL_COST_SQL,
        "invoice_cost_stream": matching.INVOICE_COST_STREAM_SQL,
        "order_cost_rollup": facts.ORDER_COST_ROLLUP_SQL,
        "order_pnl": facts.ORDER_PNL_SQL,
        "refresh_profit_model": facts.pnl_sql(
            "SELECT order_id, order_date, country, source, cancelled, "
            "CAST(revenue AS DECIMAL(18,4)) AS revenue, "
            "CAST(gross_profit AS DECIMAL(18,4)) AS gross_profit FROM pnl"),
        "enrich_order_items": facts.pnl_sql(items.ENRICH_ORDER_ITEMS_SQL),
    }
    from profitlens.plans import reports
    for module in (allocation, controls, metrics, periods, ranking, losses, quality, reports, fx, dimensions):
        queries.update(module.REFERENCE_SQL)
    return queries
