"""Aggregate metrics over the order, unit, parcel and invoice facts.

Metrics that span several facts are aggregated per fact first and joined on
the (small) group keys afterwards; units are never joined to parcels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from profitlens.functions.columns import (
    MONEY,
    money_sum,
    ratio_or_null,
    ratio_or_zero,
    yyyymm,
    zero_if_null,
)
from profitlens.functions.rules import channel_of
from profitlens.operators.facts import COST_TERMS
from profitlens.sources.items import LIVE

PNL_LINES = ("net_sales", "net_shipping", "revenue", *COST_TERMS)


def profit_by_country_channel(pnl: DataFrame) -> DataFrame:
    """P&L by channel and country with channel subtotals and a grand total.

    One ``rollup`` pass; ratios are recomputed from each row's sums.
    """
    g = pnl.rollup("channel", "country").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("sales").alias("gross_sales"),
        *[money_sum(c).alias(c) for c in PNL_LINES],
        money_sum("gross_profit").alias("gross_profit"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "channel").otherwise("total")
    return g.select(
        level.alias("level"),
        F.when(F.col("_gid") <= 1, F.col("channel")).alias("channel"),
        F.when(F.col("_gid") == 0, F.col("country")).alias("country"),
        "orders", "gross_sales", *PNL_LINES,
        (F.col("revenue") - F.col("goods")).cast(MONEY).alias("product_profit"),
        "gross_profit",
        ratio_or_zero("gross_profit", "revenue").alias("margin_rate"),
    )


def unit_economics(pnl: DataFrame, by: str = "channel") -> DataFrame:
    """Average basket, product margin, outbound and duties per unit and per euro, profit per unit."""
    g = pnl.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        money_sum("sales").alias("gs"),
        money_sum("revenue").alias("rev"),
        money_sum("goods").alias("goods"),
        money_sum("outbound").alias("outbound"),
        money_sum("duties").alias("duties"),
        money_sum("gross_profit").alias("gp"),
    )
    return g.select(
        by, "orders", "units",
        ratio_or_null("gs", "orders").alias("avg_basket"),
        ratio_or_null(F.col("rev") - F.col("goods"), "rev").alias("product_margin_rate"),
        ratio_or_null("outbound", "units").alias("outbound_per_unit"),
        ratio_or_null("outbound", "rev").alias("outbound_rate"),
        ratio_or_null("duties", "units").alias("duties_per_unit"),
        ratio_or_null("duties", "rev").alias("duties_rate"),
        ratio_or_null("gp", "units").alias("profit_per_unit"),
    )


def unit_flags_per_order(items: DataFrame) -> DataFrame:
    """Per order id (null included): units by status and the two partial-cancellation flags."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("status") != LIVE).alias("cancelled_units"),
        F.count_if(F.col("status") == "cancelled_before_shipping").alias("before_shipping"),
        F.count_if(F.col("status") == "cancelled_after_shipping").alias("after_shipping"),
        F.bool_or(F.col("status") != LIVE).alias("has_cancelled"),
        F.bool_or(F.col("status") == LIVE).alias("has_live"),
    )


def cancellation_summary(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel: units, cancelled units before and after shipping, rate, partial cancellations.

    Units are first summed per order (map-side combined, so a bulk order costs one
    row per task), then joined once to the conformed orders.
    """
    per_order = unit_flags_per_order(items)
    o = orders.select("order_id", "source", "cancelled", "net_sales")
    j = per_order.join(o, "order_id", "left")
    channel = F.when(F.col("source").isNotNull(), channel_of("source"))
    partial = (F.col("source").isNotNull() & ~F.col("cancelled") & F.col("has_cancelled")
               & F.col("has_live"))
    g = j.groupBy(channel.alias("channel")).agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("cancelled_units").cast("bigint").alias("cancelled_units"),
        F.sum("before_shipping").cast("bigint").alias("before_shipping"),
        F.sum("after_shipping").cast("bigint").alias("after_shipping"),
        F.count_if(partial).alias("partial_orders"),
        money_sum(F.when(partial, F.col("net_sales"))).alias("partial_sales"),
    )
    return g.select("channel", "units", "cancelled_units", "before_shipping", "after_shipping",
                    ratio_or_null("cancelled_units", "units").alias("cancellation_rate"),
                    "partial_orders", "partial_sales")


def invoiced_cost_by_invoice_month(matched: DataFrame) -> DataFrame:
    """Invoice lines and cost by the invoice's own month and carrier, unmatched included."""
    return matched.groupBy(yyyymm("invoice_date").alias("yyyymm"), "carrier").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("cost").alias("cost"),
        F.count("parcel_id").alias("matched_lines"),
        money_sum(F.when(F.col("parcel_id").isNotNull(), F.col("cost"))).alias("matched_cost"),
    )


def invoiced_cost_by_order(matched: DataFrame, pnl: DataFrame, by: str = "channel") -> DataFrame:
    """Matched invoice lines and cost attributed through their parcel's order."""
    m = matched.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cost").alias("cost"))
    j = pnl.select("order_id", by).join(m, "order_id", "inner")
    return j.groupBy(by).agg(F.sum("lines").cast("bigint").alias("lines"),
                             money_sum("cost").alias("cost"))


def carrier_summary(retained: DataFrame) -> DataFrame:
    """Per parcel carrier: parcels, weight, backend, retained and invoiced cost, variance."""
    invoiced = F.col("provenance") == "invoiced"
    g = retained.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.coalesce(F.sum("weight_kg"), F.lit(0.0)).alias("weight_kg"),
        money_sum("estimated_cost").alias("backend_cost"),
        money_sum("retained_cost").alias("retained_cost"),
        money_sum("invoiced_cost").alias("invoiced_cost"),
        money_sum(F.when(invoiced, F.col("invoiced_cost") - zero_if_null("estimated_cost")))
        .alias("matched_gap"),
    )
    variance = (F.col("retained_cost") - F.col("backend_cost")).cast(MONEY)
    return g.select(
        "carrier", "parcels", "weight_kg", "backend_cost", "retained_cost", "invoiced_cost",
        ratio_or_null("retained_cost", "parcels").alias("mean_cost"),
        variance.alias("variance_eur"),
        ratio_or_null(variance, "backend_cost").alias("variance_pct"),
        "matched_gap",
    )


def match_coverage(retained: DataFrame, orders: DataFrame) -> DataFrame:
    """Per carrier and in total: parcels by provenance and invoice match rates."""
    ids = orders.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_exists"))
    j = retained.join(ids, retained.order_id == ids._oid, "left")
    matched_order = F.when(
        (F.col("provenance") == "invoiced") & F.col("_exists").isNotNull(), F.col("order_id"))
    g = j.rollup("carrier").agg(
        F.grouping("carrier").alias("_g"),
        F.count(F.lit(1)).alias("parcels"),
        F.count_if(F.col("provenance") == "invoiced").alias("invoiced"),
        F.count_if(F.col("provenance") == "estimate").alias("estimated"),
        F.count_if(F.col("provenance") == "none").alias("no_cost"),
        F.count_if(F.coalesce(F.col("estimated_cost"), F.lit(0)) != 0).alias("with_backend_cost"),
        F.count_distinct(matched_order).alias("orders_matched"),
    )
    # One number: the order count that the total row's match rate divides by.
    total = orders.count()
    is_total = F.col("_g") == 1
    return g.select(
        F.when(~is_total, F.col("carrier")).alias("carrier"),
        "parcels", "invoiced", "estimated", "no_cost",
        ratio_or_null("invoiced", "parcels").alias("parcel_match_rate"),
        "with_backend_cost", "orders_matched",
        F.when(is_total, F.lit(total) - F.col("orders_matched")).alias("orders_unmatched"),
        F.when(is_total, ratio_or_null("orders_matched", F.lit(total))).alias("order_match_rate"),
    )


def isbn_item_pnl(items: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per ISBN key (and ``by`` groups): units, live units, item revenue, goods, margin
    and control units.

    Two-level aggregation: first per item group (one quantity each), then per
    ISBN, so a best-selling title's units are combined map-side.
    """
    from profitlens.functions.rules import isbn_key
    live = F.col("status") == LIVE
    per_group = items.groupBy(*by, "item_group_id").agg(
        F.first(isbn_key("isbn")).alias("isbn"),
        F.first("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("units"),
        F.count_if(live).alias("live_units"),
        F.sum(F.when(live, F.col("customer_price_per_item_eur"))).alias("item_revenue"),
        F.sum("product_cost_eur").alias("goods"),
    )
    g = per_group.groupBy(*by, "isbn").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("live_units").cast("bigint").alias("live_units"),
        money_sum("item_revenue").alias("item_revenue"),
        money_sum("goods").alias("goods"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("control_units"),
    )
    return g.select(*by, "isbn", "units", "live_units", "item_revenue", "goods",
                    (F.col("item_revenue") - F.col("goods")).cast(MONEY).alias("item_margin"),
                    "control_units")


def margin_variants(pnl: DataFrame, by: str = "channel") -> DataFrame:
    """Provisional margin (gross sales − goods − backend parcel estimate) and full margin
    against the backend's own gross profit."""
    g = pnl.groupBy(by).agg(
        money_sum("sales").alias("gross_sales"),
        money_sum("goods").alias("_goods"),
        money_sum("shipping_estimate").alias("_est"),
        money_sum("gross_profit").alias("full"),
        money_sum("gross_profit_eur").alias("backend"),
    )
    prov = (F.col("gross_sales") - F.col("_goods") - F.col("_est")).cast(MONEY)
    return g.select(
        by, "gross_sales", prov.alias("provisional"), "full", "backend",
        (prov - F.col("backend")).cast(MONEY).alias("gap_provisional"),
        (F.col("full") - F.col("backend")).cast(MONEY).alias("gap_full"),
        ratio_or_null(prov, "gross_sales").alias("provisional_rate"),
    )


def carrier_filtered_profit(pnl: DataFrame, retained: DataFrame, carrier: str,
                            by: str = "channel") -> DataFrame:
    """Profit when a carrier filter applies: revenue and order costs stay whole, only
    that carrier's parcel costs are deducted."""
    per_order = retained.where(F.col("carrier") == carrier).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("f_parcels"),
        F.sum("retained_cost").alias("f_outbound"),
        F.sum("duties_taxes_eur").alias("f_duties"),
        F.sum("shipping_supply_cost_eur").alias("f_supplies"),
    )
    j = pnl.join(per_order, "order_id", "left")
    profit = F.col("revenue")
    for c in COST_TERMS:
        if c in ("outbound", "duties", "supplies"):
            profit = profit - zero_if_null(f"f_{c}")
        else:
            profit = profit - F.col(c)
    g = j.groupBy(by).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("revenue"),
        money_sum("f_outbound").alias("outbound"),
        money_sum("f_duties").alias("duties"),
        money_sum("f_supplies").alias("supplies"),
        money_sum(profit).alias("gross_profit"),
        F.coalesce(F.sum("f_parcels"), F.lit(0)).cast("bigint").alias("parcels"),
    )
    return g



def _reference_sql():
    from profitlens.functions.sqltext import msum, ratio, ratio0
    from profitlens.operators.facts import pnl_sql
    lines = ("net_sales", "net_shipping", "revenue", *COST_TERMS)
    q = {}
    q["profit_by_country_channel"] = pnl_sql(f"""
SELECT CASE grouping(channel, country) WHEN 0 THEN 'detail' WHEN 1 THEN 'channel' ELSE 'total' END
         AS level,
       channel, country, count(*) AS orders, {msum('sales')} AS gross_sales,
       {', '.join(f"{msum(c)} AS {c}" for c in lines)},
       CAST(sum(revenue) - sum(goods) AS DECIMAL(18,4)) AS product_profit,
       {msum('gross_profit')} AS gross_profit,
       {ratio0('sum(gross_profit)', 'sum(revenue)')} AS margin_rate
FROM pnl GROUP BY ROLLUP (channel, country)""")
    q["unit_economics"] = pnl_sql(f"""
SELECT channel, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       {ratio('coalesce(sum(sales), 0)', 'count(*)')} AS avg_basket,
       {ratio('sum(revenue) - sum(goods)', 'sum(revenue)')} AS product_margin_rate,
       {ratio('sum(outbound)', 'sum(units)')} AS outbound_per_unit,
       {ratio('sum(outbound)', 'sum(revenue)')} AS outbound_rate,
       {ratio('sum(duties)', 'sum(units)')} AS duties_per_unit,
       {ratio('sum(duties)', 'sum(revenue)')} AS duties_rate,
       {ratio('sum(gross_profit)', 'sum(units)')} AS profit_per_unit
FROM pnl GROUP BY channel""")
    from profitlens.functions.sqltext import channel_sql
    q["cancellation_summary"] = pnl_sql(f"""
, per_order AS (
  SELECT order_id, count(*) AS units,
         count(*) FILTER (WHERE status <> 'live') AS cancelled_units,
         count(*) FILTER (WHERE status = 'cancelled_before_shipping') AS before_shipping,
         count(*) FILTER (WHERE status = 'cancelled_after_shipping') AS after_shipping,
         bool_or(status <> 'live') AS has_cancelled, bool_or(status = 'live') AS has_live
  FROM items_e GROUP BY order_id)
SELECT CASE WHEN o.order_id IS NOT NULL THEN {channel_sql('o.source')} END AS channel,
       CAST(sum(p.units) AS BIGINT) AS units,
       CAST(sum(p.cancelled_units) AS BIGINT) AS cancelled_units,
       CAST(sum(p.before_shipping) AS BIGINT) AS before_shipping,
       CAST(sum(p.after_shipping) AS BIGINT) AS after_shipping,
       {ratio('sum(p.cancelled_units)', 'sum(p.units)')} AS cancellation_rate,
       count(*) FILTER (WHERE o.order_id IS NOT NULL AND NOT o.cancelled AND p.has_cancelled
                        AND p.has_live) AS partial_orders,
       {msum("CASE WHEN o.order_id IS NOT NULL AND NOT o.cancelled AND p.has_cancelled AND p.has_live THEN o.net_sales END")}
         AS partial_sales
FROM per_order p LEFT JOIN orders_c o ON o.order_id = p.order_id
GROUP BY 1""")
    q["invoiced_cost_by_invoice_month"] = pnl_sql(f"""
SELECT CAST(year(invoice_date) * 100 + month(invoice_date) AS INTEGER) AS yyyymm, carrier,
       count(*) AS lines, {msum('cost')} AS cost, count(parcel_id) AS matched_lines,
       {msum('CASE WHEN parcel_id IS NOT NULL THEN cost END')} AS matched_cost
FROM matched GROUP BY 1, 2""")
    q["carrier_summary"] = pnl_sql(f"""
SELECT carrier, count(*) AS parcels, coalesce(sum(weight_kg), 0.0) AS weight_kg,
       {msum('estimated_cost')} AS backend_cost, {msum('retained_cost')} AS retained_cost,
       {msum('invoiced_cost')} AS invoiced_cost,
       {ratio('coalesce(sum(retained_cost), 0)', 'count(*)')} AS mean_cost,
       CAST(coalesce(sum(retained_cost), 0) - coalesce(sum(estimated_cost), 0) AS DECIMAL(18,4))
         AS variance_eur,
       {ratio('coalesce(sum(retained_cost), 0) - coalesce(sum(estimated_cost), 0)',
              'coalesce(sum(estimated_cost), 0)')} AS variance_pct,
       {msum("CASE WHEN provenance = 'invoiced' THEN invoiced_cost - coalesce(estimated_cost, 0) END")}
         AS matched_gap
FROM retained GROUP BY carrier""")
    q["language_revenue_allocation"] = pnl_sql("""
, per AS (SELECT order_id, language, count(*) AS n FROM items_e
          WHERE order_id IS NOT NULL GROUP BY order_id, language),
  alloc AS (SELECT per.language, per.n,
                   CAST(p.revenue AS DOUBLE) * per.n / sum(per.n) OVER (PARTITION BY per.order_id) AS a
            FROM per JOIN pnl p ON p.order_id = per.order_id)
SELECT language, CAST(sum(n) AS BIGINT) AS units, sum(a) AS allocated_revenue
FROM alloc GROUP BY language""")
    q["match_coverage"] = pnl_sql(f"""
, r AS (SELECT r.*, o.order_id AS existing_order FROM retained r
        LEFT JOIN orders_c o ON o.order_id = r.order_id),
  n_orders AS (SELECT count(*) AS n FROM orders_c)
SELECT carrier, count(*) AS parcels,
       count(*) FILTER (WHERE provenance = 'invoiced') AS invoiced,
       count(*) FILTER (WHERE provenance = 'estimate') AS estimated,
       count(*) FILTER (WHERE provenance = 'none') AS no_cost,
       {ratio("count(*) FILTER (WHERE provenance = 'invoiced')", 'count(*)')} AS parcel_match_rate,
       count(*) FILTER (WHERE coalesce(estimated_cost, 0) <> 0) AS with_backend_cost,
       count(DISTINCT CASE WHEN provenance = 'invoiced' THEN existing_order END) AS orders_matched,
       CASE WHEN grouping(carrier) = 1 THEN (SELECT n FROM n_orders)
         - count(DISTINCT CASE WHEN provenance = 'invoiced' THEN existing_order END) END
         AS orders_unmatched,
       CASE WHEN grouping(carrier) = 1 THEN
         {ratio("count(DISTINCT CASE WHEN provenance = 'invoiced' THEN existing_order END)",
                '(SELECT n FROM n_orders)')} END AS order_match_rate
FROM r GROUP BY ROLLUP (carrier)""")
    q["isbn_item_pnl"] = pnl_sql(f"""
, g AS (SELECT item_group_id, any_value(isbn_key) AS isbn, any_value(quantity) AS quantity,
               count(*) AS units, count(*) FILTER (WHERE status = 'live') AS live_units,
               sum(CASE WHEN status = 'live' THEN customer_price_per_item_eur END) AS item_revenue,
               sum(product_cost_eur) AS goods
        FROM items_e GROUP BY item_group_id)
SELECT isbn, CAST(sum(units) AS BIGINT) AS units, CAST(sum(live_units) AS BIGINT) AS live_units,
       {msum('item_revenue')} AS item_revenue, {msum('goods')} AS goods,
       CAST(coalesce(sum(item_revenue), 0) - coalesce(sum(goods), 0) AS DECIMAL(18,4)) AS item_margin,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS control_units
FROM g GROUP BY isbn""")
    q["margin_variants"] = pnl_sql(f"""
SELECT p.channel, {msum('p.sales')} AS gross_sales,
       CAST(coalesce(sum(p.sales), 0) - sum(p.goods) - sum(p.shipping_estimate) AS DECIMAL(18,4))
         AS provisional,
       {msum('p.gross_profit')} AS "full", {msum('o.gross_profit_eur')} AS backend,
       CAST(coalesce(sum(p.sales), 0) - sum(p.goods) - sum(p.shipping_estimate)
            - coalesce(sum(o.gross_profit_eur), 0) AS DECIMAL(18,4)) AS gap_provisional,
       CAST(sum(p.gross_profit) - coalesce(sum(o.gross_profit_eur), 0) AS DECIMAL(18,4)) AS gap_full,
       {ratio('coalesce(sum(p.sales), 0) - sum(p.goods) - sum(p.shipping_estimate)',
              'coalesce(sum(p.sales), 0)')} AS provisional_rate
FROM pnl p JOIN orders_c o ON o.order_id = p.order_id GROUP BY p.channel""")
    q["carrier_filtered_profit"] = pnl_sql(f"""
, f AS (SELECT order_id, count(*) AS n, sum(retained_cost) AS outbound,
               sum(duties_taxes_eur) AS duties, sum(shipping_supply_cost_eur) AS supplies
        FROM retained WHERE carrier = 'La Poste' GROUP BY order_id)
SELECT p.channel, count(*) AS orders, {msum('p.revenue')} AS revenue,
       {msum('f.outbound')} AS outbound, {msum('f.duties')} AS duties,
       {msum('f.supplies')} AS supplies,
       {msum('p.revenue - p.goods - p.inbound - coalesce(f.outbound, 0) - coalesce(f.duties, 0) - p.commissions - coalesce(f.supplies, 0) - p.returns - p.generic')}
         AS gross_profit,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS parcels
FROM pnl p LEFT JOIN f ON f.order_id = p.order_id GROUP BY p.channel""")
    q["invoiced_cost_by_order_channel"] = pnl_sql(f"""
SELECT p.channel, CAST(count(*) AS BIGINT) AS lines, {msum('m.cost')} AS cost
FROM matched m JOIN pnl p ON p.order_id = m.order_id GROUP BY p.channel""")
    return q


REFERENCE_SQL = _reference_sql()
