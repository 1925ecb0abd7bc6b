"""Monthly exchange rates, sales reconstruction from local currency, and its impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from profitlens.functions.columns import growth, ratio_or_null, ratio_or_zero, zero_if_null
from profitlens.operators.stats import exact_percentiles
from profitlens.operators.periods import CURRENT, PRIOR, in_period, period_bounds, tag_periods

# Order-level cost copies the backend exports, summed as one order cost.
ORDER_LEVEL_COSTS = (
    "product_cost_eur", "inbound_transportation_cost_eur",
    "total_shipping_cost_to_delivery_country_eur", "duties_and_taxes_eur",
    "marketplace_fees_eur", "total_shipping_supplies_eur", "returns_and_refunds_eur",
    "total_generic_costs_eur",
)


# Those of the original study of live orders, which leaves out transport and supplies.
LIVE_ORDER_COSTS = tuple(c for c in ORDER_LEVEL_COSTS if c not in (
    "total_shipping_cost_to_delivery_country_eur", "total_shipping_supplies_eur"))


def monthly_fx_rates(orders: DataFrame) -> DataFrame:
    """Unweighted mean rate per currency (as given) and order month.

    ``orders`` is the conformed order table carrying ``currency`` and
    ``currency_rate``; zero rates and cancelled orders count.
    """
    rows = orders.where(F.col("currency").isNotNull() & F.col("currency_rate").isNotNull()
                        & F.col("order_date").isNotNull())
    return rows.groupBy("currency", "yyyymm").agg(
        F.avg("currency_rate").alias("rate"), F.count(F.lit(1)).alias("orders"))


def reconstruct_sales(orders: DataFrame, rates: DataFrame, fallback: bool = True) -> DataFrame:
    """Native EUR sales, or with ``fallback`` the local amount ÷ the month's mean rate.

    The rate table has one row per (currency, month) and is joined on both keys;
    adaptive execution broadcasts it once its real size is known.
    """
    native = F.col("sales")
    if not fallback:
        return orders.select(
            "order_id", native.alias("sales_native"),
            native.cast(DoubleType()).alias("sales_reconstructed"),
            F.when(native.isNotNull(), "native").otherwise("missing").alias("basis"))
    r = rates.select(F.col("currency").alias("_cur"), F.col("yyyymm").alias("_ym"), "rate")
    j = orders.join(r, (F.col("currency") == F.col("_cur")) & (F.col("yyyymm") == F.col("_ym")),
                    "left")
    amount = F.col("order_amount_local")
    converted = F.when(
        (amount.isNotNull()) & (amount != 0) & F.col("rate").isNotNull() & (F.col("rate") != 0),
        F.try_divide(amount.cast(DoubleType()), F.col("rate")))
    recon = F.when(native.isNotNull(), native.cast(DoubleType())).otherwise(converted)
    basis = (F.when(native.isNotNull(), "native").when(converted.isNotNull(), "converted")
             .otherwise("missing"))
    return j.select("order_id", native.alias("sales_native"),
                    recon.alias("sales_reconstructed"), basis.alias("basis"),
                    *[c for c in orders.columns if c not in ("order_id", "sales")])


def validate_reconstruction(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Back-test of :func:`reconstruct_sales` per source and currency, on orders whose EUR sales are known.

    ``median_ratio`` and ``within_5pct`` compare converted with recorded sales; they are null when no order
    has both.  ``to_convert``, ``converted_sales`` and ``missing`` tell what depends on the conversion.
    """
    # Without its EUR sales every order is converted where it can be.
    known = orders.withColumnRenamed("sales", "_sales").withColumn("sales", F.lit(None).cast("decimal(18,4)"))
    r = reconstruct_sales(known, rates).select(
        "source", "currency", F.col("_sales").alias("sales"), F.col("sales_reconstructed").alias("converted"))
    r = r.withColumn("ratio", F.try_divide("converted", F.col("sales").cast(DoubleType())))
    rest = F.col("sales").isNull()
    g = r.groupBy("source", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count("ratio").alias("tested"),
        F.avg(F.round("ratio", 6).between(0.95, 1.05).cast(DoubleType())).alias("within_5pct"),
        F.count_if(rest & F.col("converted").isNotNull()).alias("to_convert"),
        F.coalesce(F.sum(F.when(rest, F.col("converted"))), F.lit(0.0)).alias("converted_sales"),
        F.count_if(rest & F.col("converted").isNull()).alias("missing"))
    medians = exact_percentiles(r, ["source", "currency"], "ratio", [0.5]).select(
        F.col("source").alias("_source"), F.col("currency").alias("_currency"), F.col("value").alias("median_ratio"))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("currency").eqNullSafe(F.col("_currency"))
    return g.join(medians, same, "left").select(
        "source", "currency", "orders", "tested", "median_ratio", "within_5pct", "to_convert", "converted_sales",
        "missing")


def fx_impact(reconstructed: DataFrame, by: str = "channel",
              cost_columns: tuple[str, ...] = ORDER_LEVEL_COSTS) -> DataFrame:
    """Native against reconstructed sales and profit per group, with a total row.

    Profit uses the order-level cost copies; orders lacking EUR sales are counted
    with their local amount.
    """
    costs = None
    for c in cost_columns:
        costs = zero_if_null(c) if costs is None else costs + zero_if_null(c)
    sn = F.coalesce(F.col("sales_native").cast(DoubleType()), F.lit(0.0))
    sr = F.coalesce(F.col("sales_reconstructed"), F.lit(0.0))
    ship = zero_if_null("shipping_fee_eur").cast(DoubleType())
    g = reconstructed.rollup(by).agg(
        F.grouping(by).alias("_g"),
        F.sum(sn).alias("sales_native"),
        F.sum(sr).alias("sales_reconstructed"),
        F.sum(sn + ship - costs.cast(DoubleType())).alias("profit_native"),
        F.sum(sr + ship - costs.cast(DoubleType())).alias("profit_reconstructed"),
        F.count_if(F.col("sales_native").isNull()).alias("missing_orders"),
        F.coalesce(F.sum(F.when(F.col("sales_native").isNull(), F.col("order_amount_local"))),
                   F.lit(0)).cast("decimal(18,4)").alias("missing_local"),
    )
    return g.select(
        F.when(F.col("_g") == 0, F.col(by)).alias(by),
        "sales_native", "sales_reconstructed", "profit_native", "profit_reconstructed",
        ratio_or_null("profit_native", "sales_native").alias("rate_native"),
        ratio_or_null("profit_reconstructed", "sales_reconstructed").alias("rate_reconstructed"),
        "missing_orders", "missing_local",
    )


def reconstructed_year_over_year(reconstructed: DataFrame, pnl: DataFrame, as_of: str) -> DataFrame:
    """Revenue, gross profit and margin on reconstructed sales per channel, against a year earlier.

    Costs are those of the order profit; cancelled orders have no revenue.  The headline rate divides the
    profit on native sales by the reconstructed revenue.  The row without a channel is for all orders.
    """
    sales = F.when(F.col("cancelled"), 0.0).otherwise(
        F.coalesce("sales_reconstructed", F.lit(0.0)) + F.col("net_shipping").cast(DoubleType()))
    costs = (F.col("_revenue") - F.col("_native")).cast(DoubleType())
    own = pnl.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", "channel", F.col("revenue").alias("_revenue"), F.col("gross_profit").alias("_native"))
    rows = tag_periods(own, as_of).join(reconstructed.select("order_id", sales.alias("r")), "order_id")
    rows = rows.select("channel", "period", "r", (F.col("r") - costs).alias("p"),
                       F.col("_native").cast(DoubleType()).alias("h"))
    g = rows.rollup("channel").agg(F.grouping("channel").alias("_g"), *[
        F.coalesce(F.sum(in_period(period, c)), F.lit(0.0)).alias(c + end)
        for c in "rph" for period, end in ((CURRENT, ""), (PRIOR, "_prior"))])
    rates = {name + end: ratio_or_zero(c + end, "r" + end)
             for name, c in (("margin", "p"), ("headline", "h")) for end in ("", "_prior")}
    return g.select(
        F.when(F.col("_g") == 0, F.col("channel")).alias("channel"),
        F.col("r").alias("revenue"), F.col("r_prior").alias("revenue_prior"), growth("r", "r_prior").alias("revenue_pct"),
        F.col("p").alias("gross_profit"), F.col("p_prior").alias("gross_profit_prior"),
        growth("p", "p_prior").alias("gross_profit_pct"),
        *[column for name in ("margin", "headline") for column in (
            rates[name].alias(f"{name}_rate"), rates[f"{name}_prior"].alias(f"{name}_rate_prior"),
            ((rates[name] - rates[f"{name}_prior"]) * 10000).alias(f"{name}_bps"))])


def _reference_sql():
    from profitlens.functions.sqltext import channel_sql, ratio, ratio0
    from profitlens.operators.facts import pnl_sql
    q = {}
    reconstructed = """
, rates AS (SELECT currency, yyyymm, avg(currency_rate) AS rate, count(*) AS orders FROM orders_c
            WHERE currency IS NOT NULL AND currency_rate IS NOT NULL AND order_date IS NOT NULL
            GROUP BY currency, yyyymm),
  recon AS (
  SELECT o.*, o.sales AS sales_native,
         CASE WHEN o.sales IS NOT NULL THEN CAST(o.sales AS DOUBLE)
              WHEN o.order_amount_local <> 0 AND r.rate <> 0
                THEN CAST(o.order_amount_local AS DOUBLE) / r.rate END AS sales_reconstructed
  FROM orders_c o LEFT JOIN rates r ON r.currency = o.currency AND r.yyyymm = o.yyyymm)"""
    q["monthly_fx_rates"] = pnl_sql(reconstructed + "\nSELECT currency, CAST(yyyymm AS INTEGER) AS yyyymm, "
                                    "rate, orders FROM rates")
    q["reconstruct_order_sales"] = pnl_sql(reconstructed + """
SELECT order_id, CAST(sales_native AS DECIMAL(18,4)) AS sales_native, sales_reconstructed,
       CASE WHEN sales_native IS NOT NULL THEN 'native'
            WHEN sales_reconstructed IS NOT NULL THEN 'converted' ELSE 'missing' END AS basis
FROM recon""")
    q["validate_sales_reconstruction"] = pnl_sql(reconstructed + """
, x AS (SELECT o.source, o.currency, o.sales,
               CASE WHEN o.order_amount_local <> 0 AND r.rate <> 0
                    THEN CAST(o.order_amount_local AS DOUBLE) / r.rate END AS converted
        FROM orders_c o LEFT JOIN rates r ON r.currency = o.currency AND r.yyyymm = o.yyyymm),
  y AS (SELECT *, converted / CAST(sales AS DOUBLE) AS ratio FROM x)
SELECT source, currency, count(*) AS orders, count(ratio) AS tested, median(ratio) AS median_ratio,
       avg(CAST(round(ratio, 6) BETWEEN 0.95 AND 1.05 AS INTEGER)) AS within_5pct,
       count(*) FILTER (WHERE sales IS NULL AND converted IS NOT NULL) AS to_convert,
       coalesce(sum(converted) FILTER (WHERE sales IS NULL), 0.0) AS converted_sales,
       count(*) FILTER (WHERE sales IS NULL AND converted IS NULL) AS missing
FROM y GROUP BY source, currency""")

    def costs(names):
        return " + ".join(f"coalesce({c}, 0)" for c in names)

    impact = f"""
, x AS (SELECT {channel_sql('source')} AS channel, sales_native, order_amount_local,
               coalesce(CAST(sales_native AS DOUBLE), 0.0) AS sn,
               coalesce(sales_reconstructed, 0.0) AS sr,
               CAST(coalesce(shipping_fee_eur, 0) AS DOUBLE) AS ship,
               CAST({{costs}} AS DOUBLE) AS costs FROM recon {{where}})
SELECT channel, sum(sn) AS sales_native, sum(sr) AS sales_reconstructed,
       sum(sn + ship - costs) AS profit_native, sum(sr + ship - costs) AS profit_reconstructed,
       {ratio('sum(sn + ship - costs)', 'sum(sn)')} AS rate_native,
       {ratio('sum(sr + ship - costs)', 'sum(sr)')} AS rate_reconstructed,
       count(*) FILTER (WHERE sales_native IS NULL) AS missing_orders,
       CAST(coalesce(sum(order_amount_local) FILTER (WHERE sales_native IS NULL), 0)
            AS DECIMAL(18,4)) AS missing_local
FROM x GROUP BY ROLLUP (channel)"""
    q["fx_impact_by_channel"] = pnl_sql(reconstructed + impact.format(where="", costs=costs(ORDER_LEVEL_COSTS)))
    q["fx_impact_live_orders"] = pnl_sql(reconstructed + impact.format(
        where="WHERE NOT cancelled", costs=costs(LIVE_ORDER_COSTS)))
    start, end = period_bounds("2026-06-30")
    sums = ", ".join(f"coalesce(sum({c}) FILTER (WHERE period = '{p}'), 0) AS {c}{e}"
                     for c in "rph" for p, e in (("current", ""), ("prior", "_prior")))
    rates = {c: (ratio0(c, "r"), ratio0(f"{c}_prior", "r_prior")) for c in "ph"}
    q["reconstructed_profit_year_over_year"] = pnl_sql(reconstructed + f"""
, x AS (SELECT p.*, CASE WHEN p.order_date BETWEEN DATE '{start}' AND DATE '{end}' THEN 'current'
                         WHEN CAST(p.order_date + INTERVAL 12 MONTH AS DATE) BETWEEN DATE '{start}'
                              AND DATE '{end}' THEN 'prior' END AS period,
               CASE WHEN p.cancelled THEN 0.0
                    ELSE coalesce(o.sales_reconstructed, 0.0) + CAST(p.net_shipping AS DOUBLE) END AS r
        FROM pnl p JOIN recon o ON o.order_id = p.order_id),
  y AS (SELECT channel, period, r, CAST(gross_profit AS DOUBLE) AS h,
               r - CAST(revenue - gross_profit AS DOUBLE) AS p FROM x WHERE period IS NOT NULL),
  g AS (SELECT channel, {sums} FROM y GROUP BY ROLLUP (channel))
SELECT channel, r AS revenue, r_prior AS revenue_prior, {ratio('r - r_prior', 'r_prior')} AS revenue_pct,
       p AS gross_profit, p_prior AS gross_profit_prior, {ratio('p - p_prior', 'p_prior')} AS gross_profit_pct,
       {rates['p'][0]} AS margin_rate, {rates['p'][1]} AS margin_rate_prior,
       ({rates['p'][0]} - {rates['p'][1]}) * 10000 AS margin_bps,
       {rates['h'][0]} AS headline_rate, {rates['h'][1]} AS headline_rate_prior,
       ({rates['h'][0]} - {rates['h'][1]}) * 10000 AS headline_bps
FROM g""")
    return q


REFERENCE_SQL = _reference_sql()
