"""Order-level facts: child cost roll-ups and the ten-term order P&L.

Children are always aggregated per order **before** joining to orders, so every
join is one-to-one on ``order_id``.  Partial (map-side) aggregation absorbs a
bulk order owning a tenth of all units: each map task ships one row per order
it saw, never the units themselves.  The order table and both aggregates are
hash-partitioned on ``order_id`` with the same partition count, so the joins
reuse that partitioning instead of shuffling again; a hint keeps Spark from broadcasting one of them
when its compressed file is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import MONEY, money_sum, zero_if_null

ROLLUP_COLUMNS = (
    "order_id", "units", "returns", "generic", "parcels", "shipping_estimate", "duties",
    "supplies",
)

COST_TERMS = (
    "goods", "inbound", "outbound", "duties", "commissions", "supplies", "returns", "generic",
)

ORDER_PNL_COLUMNS = (
    "order_id", "order_date", "country", "source", "cancelled", "net_sales", "net_shipping",
    "revenue", "goods", "inbound", "outbound", "duties", "commissions", "supplies", "returns",
    "generic", "gross_profit", "units",
)


def item_costs_per_order(items: DataFrame) -> DataFrame:
    """Units, returns and generic costs per order from the unit table."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("returns_and_refunds_cost_eur").alias("returns"),
            F.sum("generic_costs_eur").alias("generic"),
        )
    )


def parcel_costs_per_order(parcels: DataFrame, outbound_col: str | None = None) -> DataFrame:
    """Parcels, backend shipping estimate, duties and supplies per order.

    With ``outbound_col`` (the retained cost), its sum is added as ``outbound``.
    """
    aggs = [
        F.count(F.lit(1)).alias("parcels"),
        F.sum("shipping_cost_eur").alias("shipping_estimate"),
        F.sum("duties_taxes_eur").alias("duties"),
        F.sum("shipping_supply_cost_eur").alias("supplies"),
    ]
    if outbound_col:
        aggs.append(F.sum(outbound_col).alias("outbound"))
    return parcels.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)


def order_cost_rollup(orders: DataFrame, items: DataFrame, parcels: DataFrame) -> DataFrame:
    """One row per order with its children's counts and cost sums, missing as 0.

    ``orders`` needs ``id``; ``items`` and ``parcels`` are the raw child tables.
    Children whose order is null or unknown are left out by the left join.
    """
    o = orders.select(F.col("id").alias("order_id"))
    j = o.join(item_costs_per_order(items), "order_id", "left").join(
        parcel_costs_per_order(parcels), "order_id", "left")
    return j.select(
        "order_id",
        zero_if_null("units").cast("bigint").alias("units"),
        zero_if_null("returns").cast(MONEY).alias("returns"),
        zero_if_null("generic").cast(MONEY).alias("generic"),
        zero_if_null("parcels").cast("bigint").alias("parcels"),
        zero_if_null("shipping_estimate").cast(MONEY).alias("shipping_estimate"),
        zero_if_null("duties").cast(MONEY).alias("duties"),
        zero_if_null("supplies").cast(MONEY).alias("supplies"),
    )


def order_pnl(
    orders: DataFrame,
    items: DataFrame,
    parcel_costs: DataFrame,
    extra: tuple[str, ...] = ("yyyymm", "sales"),
) -> DataFrame:
    """Ten-term gross profit for every order.

    ``orders`` is the conformed order table carrying ``product_cost_eur``,
    ``inbound_transportation_cost_eur`` and ``marketplace_fees_eur``;
    ``items`` the raw units; ``parcel_costs`` the retained parcel table carrying
    ``retained_cost``, ``shipping_cost_eur``, ``duties_taxes_eur`` and
    ``shipping_supply_cost_eur``.

    revenue = net sales + net shipping (0 when cancelled); gross profit =
    revenue − goods − inbound − outbound − duties − commissions − supplies −
    returns − generic.  Null terms and missing children count 0; cancelled
    orders keep all their costs.  Besides the P&L columns the result keeps
    ``extra`` order columns plus ``parcels`` and ``shipping_estimate`` (the
    backend's own parcel estimate) for cost-basis comparisons.
    """
    per_item = item_costs_per_order(items)
    per_parcel = parcel_costs_per_order(parcel_costs, outbound_col="retained_cost")
    j = orders.join(per_item.hint("merge"), "order_id", "left").join(
        per_parcel.hint("merge"), "order_id", "left")
    terms = {
        "goods": zero_if_null("product_cost_eur"),
        "inbound": zero_if_null("inbound_transportation_cost_eur"),
        "outbound": zero_if_null("outbound"),
        "duties": zero_if_null("duties"),
        "commissions": zero_if_null("marketplace_fees_eur"),
        "supplies": zero_if_null("supplies"),
        "returns": zero_if_null("returns"),
        "generic": zero_if_null("generic"),
    }
    revenue = F.col("net_sales") + F.col("net_shipping")
    profit = revenue
    for t in COST_TERMS:
        profit = profit - terms[t]
    return j.select(
        "order_id", "order_date", "country", "source", "cancelled", "net_sales",
        "net_shipping",
        revenue.cast(MONEY).alias("revenue"),
        *[terms[t].cast(MONEY).alias(t) for t in COST_TERMS],
        profit.cast(MONEY).alias("gross_profit"),
        zero_if_null("units").cast("bigint").alias("units"),
        *extra,
        zero_if_null("parcels").cast("bigint").alias("parcels"),
        zero_if_null("shipping_estimate").cast(MONEY).alias("shipping_estimate"),
    )


# Reference query of order_cost_rollup.
ORDER_COST_ROLLUP_SQL = """
SELECT o.id AS order_id,
       coalesce(i.units, 0) AS units,
       CAST(coalesce(i.returns, 0) AS DECIMAL(18,4)) AS returns,
       CAST(coalesce(i.generic, 0) AS DECIMAL(18,4)) AS generic,
       coalesce(p.parcels, 0) AS parcels,
       CAST(coalesce(p.shipping_estimate, 0) AS DECIMAL(18,4)) AS shipping_estimate,
       CAST(coalesce(p.duties, 0) AS DECIMAL(18,4)) AS duties,
       CAST(coalesce(p.supplies, 0) AS DECIMAL(18,4)) AS supplies
FROM customer_orders o
LEFT JOIN (SELECT order_id, count(*) AS units, sum(returns_and_refunds_cost_eur) AS returns,
                  sum(generic_costs_eur) AS generic
           FROM order_items GROUP BY order_id) i ON i.order_id = o.id
LEFT JOIN (SELECT order_id, count(*) AS parcels, sum(shipping_cost_eur) AS shipping_estimate,
                  sum(duties_taxes_eur) AS duties, sum(shipping_supply_cost_eur) AS supplies
           FROM parcels GROUP BY order_id) p ON p.order_id = o.id
"""


def _pnl_ctes() -> dict[str, str]:
    from profitlens.functions.sqltext import channel_sql, peer_sql
    from profitlens.operators.matching import MATCHING_CTES
    from profitlens.sources.items import ENRICHED_ITEMS_SQL
    ctes = dict(MATCHING_CTES)
    ctes["items_e"] = ENRICHED_ITEMS_SQL
    ctes["pnl"] = f"""
SELECT o.order_id, o.order_date, o.yyyymm, o.country, o.source, o.cancelled, o.net_sales,
       o.net_shipping, o.sales,
       o.net_sales + o.net_shipping AS revenue,
       coalesce(o.product_cost_eur, 0) AS goods,
       coalesce(o.inbound_transportation_cost_eur, 0) AS inbound,
       coalesce(pp.outbound, 0) AS outbound,
       coalesce(pp.duties, 0) AS duties,
       coalesce(o.marketplace_fees_eur, 0) AS commissions,
       coalesce(pp.supplies, 0) AS supplies,
       coalesce(ii.returns, 0) AS returns,
       coalesce(ii.generic, 0) AS generic,
       o.net_sales + o.net_shipping - coalesce(o.product_cost_eur, 0)
         - coalesce(o.inbound_transportation_cost_eur, 0) - coalesce(pp.outbound, 0)
         - coalesce(pp.duties, 0) - coalesce(o.marketplace_fees_eur, 0)
         - coalesce(pp.supplies, 0) - coalesce(ii.returns, 0) - coalesce(ii.generic, 0)
         AS gross_profit,
       coalesce(ii.units, 0) AS units,
       coalesce(pp.parcels, 0) AS parcels,
       coalesce(pp.shipping_estimate, 0) AS shipping_estimate,
       {channel_sql('o.source')} AS channel,
       {peer_sql('o.source')} AS peer
FROM orders_c o
LEFT JOIN (SELECT order_id, count(*) AS parcels, sum(retained_cost) AS outbound,
                  sum(duties_taxes_eur) AS duties, sum(shipping_supply_cost_eur) AS supplies,
                  sum(shipping_cost_eur) AS shipping_estimate
           FROM retained GROUP BY order_id) pp ON pp.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(*) AS units, sum(returns_and_refunds_cost_eur) AS returns,
                  sum(generic_costs_eur) AS generic
           FROM order_items GROUP BY order_id) ii ON ii.order_id = o.order_id"""
    return ctes


PNL_CTES = _pnl_ctes()


def pnl_sql(body: str) -> str:
    """A reference query over the order P&L (CTE ``pnl``) and the facts before it."""
    from profitlens.functions.sqltext import with_ctes
    return with_ctes(PNL_CTES, body)


# Reference query of order_pnl.
ORDER_PNL_SQL = pnl_sql(
    "SELECT order_id, order_date, country, source, cancelled, net_sales, net_shipping, "
    + ", ".join(f"CAST({c} AS DECIMAL(18,4)) AS {c}" for c in
                ("revenue", *COST_TERMS, "gross_profit"))
    + ", units FROM pnl")
