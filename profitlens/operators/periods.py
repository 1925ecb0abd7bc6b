"""Trailing periods, year-over-year and month-over-month comparisons, trends and running totals.

A comparison is one pass: rows of both periods are tagged, then a single
conditional aggregate gives current and prior values side by side, so there is
no self-join of the fact table.  Prior-year rows are matched by shifting their
date forward twelve months (29 February folds into 28 February).
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import (
    MONEY,
    growth,
    monday_week,
    ratio_or_zero,
)

CURRENT, PRIOR = "current", "prior"


def add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def period_bounds(as_of: str | dt.date, months: int = 12) -> tuple[dt.date, dt.date]:
    """(start, end) of the trailing period: ``as_of`` + 1 day − ``months`` to ``as_of``."""
    end = as_date(as_of)
    return add_months(end + dt.timedelta(days=1), -months), end


def trailing_period(df: DataFrame, as_of: str | dt.date, months: int = 12,
                    date_col: str = "order_date") -> DataFrame:
    """Rows dated within the trailing period ending ``as_of`` (inclusive)."""
    start, end = period_bounds(as_of, months)
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def period_of(date_col: str, as_of: str | dt.date, months: int = 12,
              shift_months: int = 12) -> Column:
    """'current' within the trailing period, 'prior' when the date shifted forward
    ``shift_months`` falls in it, else null."""
    start, end = period_bounds(as_of, months)
    d = F.col(date_col)
    return (
        F.when(d.between(F.lit(start), F.lit(end)), F.lit(CURRENT))
        .when(F.add_months(d, shift_months).between(F.lit(start), F.lit(end)), F.lit(PRIOR))
    )


def tag_periods(df: DataFrame, as_of: str | dt.date, months: int = 12,
                date_col: str = "order_date") -> DataFrame:
    """Keep rows of the current and prior periods, tagged in column ``period``."""
    start, _ = period_bounds(as_of, months)
    lower = add_months(start, -12)
    return (
        df.where(F.col(date_col) >= F.lit(lower))
        .withColumn("period", period_of(date_col, as_of, months))
        .where(F.col("period").isNotNull())
    )


def in_period(period: str, c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.col("period") == period, c)


def compare_periods(
    tagged: DataFrame,
    by: Sequence[str],
    sums: Sequence[str] = ("revenue", "gross_profit"),
    counts: bool = True,
    with_total: bool = False,
) -> DataFrame:
    """Current and ``_prior`` values per group from period-tagged rows.

    Money sums are 0 when empty, ``orders`` counts rows, ``units`` sums units.
    With ``with_total`` a rollup adds one total row whose group columns are null.
    """
    aggs = []
    if counts:
        aggs += [
            F.count_if(F.col("period") == CURRENT).alias("orders"),
            F.count_if(F.col("period") == PRIOR).alias("orders_prior"),
            F.coalesce(F.sum(in_period(CURRENT, "units")), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum(in_period(PRIOR, "units")), F.lit(0)).cast("bigint")
            .alias("units_prior"),
        ]
    for s in sums:
        aggs += [
            F.coalesce(F.sum(in_period(CURRENT, s)), F.lit(0)).cast(MONEY).alias(s),
            F.coalesce(F.sum(in_period(PRIOR, s)), F.lit(0)).cast(MONEY).alias(f"{s}_prior"),
        ]
    aggs.append(F.count_if(F.col("period") == PRIOR).alias("_prior_rows"))
    if not with_total:
        return tagged.groupBy(*by).agg(*aggs)
    g = tagged.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid"))
    return g.select(*[F.when(F.col("_gid") == 0, F.col(b)).alias(b) for b in by],
                    *[c for c in g.columns if c not in (*by, "_gid")], "_gid")


def margin_change_bps(gp: str, rev: str, gp_prior: str, rev_prior: str,
                      prior_rows: str = "_prior_rows") -> Column:
    """(current − prior margin rate) × 10,000; the prior rate is 0 without prior rows."""
    prior_rate = F.when(F.col(prior_rows) > 0, ratio_or_zero(gp_prior, rev_prior)).otherwise(0.0)
    return (ratio_or_zero(gp, rev) - prior_rate) * 10000


def channel_year_over_year(pnl: DataFrame, as_of: str | dt.date, months: int = 12,
                           by: Sequence[str] = ("channel",)) -> DataFrame:
    """Trailing period per group against the same dates a year earlier."""
    c = compare_periods(tag_periods(pnl.where(F.col("order_date").isNotNull()), as_of, months),
                        by)
    return c.select(
        *by,
        "orders", "orders_prior", growth("orders", "orders_prior").alias("orders_pct"),
        "units", "units_prior", growth("units", "units_prior").alias("units_pct"),
        "revenue", "revenue_prior",
        (F.col("revenue") - F.col("revenue_prior")).cast(MONEY).alias("revenue_delta"),
        growth("revenue", "revenue_prior").alias("revenue_pct"),
        "gross_profit", "gross_profit_prior",
        (F.col("gross_profit") - F.col("gross_profit_prior")).cast(MONEY)
        .alias("gross_profit_delta"),
        growth("gross_profit", "gross_profit_prior").alias("gross_profit_pct"),
        ratio_or_zero("gross_profit", "revenue").alias("margin_rate"),
        F.when(F.col("_prior_rows") > 0, ratio_or_zero("gross_profit_prior", "revenue_prior"))
        .otherwise(0.0).alias("margin_rate_prior"),
        margin_change_bps("gross_profit", "revenue", "gross_profit_prior", "revenue_prior")
        .alias("margin_bps"),
    )


def month_over_month_sales(orders: DataFrame) -> DataFrame:
    """Gross sales per calendar month with the previous month's value and growth.

    Months run from the first to the last month with orders, empty months
    included.  The month sequence is derived in Spark from the data's span; the
    ``lag`` runs over that dense sequence (one row per month), so it always
    looks at the calendar month before.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).alias("gross_sales"))
    span = dated.agg(F.min(F.trunc("order_date", "month")).alias("lo"),
                     F.max(F.trunc("order_date", "month")).alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m"))
    dense = months.join(monthly, "m", "left").select(
        "m", F.coalesce("gross_sales", F.lit(0)).cast(MONEY).alias("gross_sales"))
    prev = F.coalesce(F.lag("gross_sales").over(Window.orderBy("m")), F.lit(0)).cast(MONEY)
    return dense.select(
        (F.year("m") * 100 + F.month("m")).cast("int").alias("yyyymm"),
        "gross_sales",
        prev.alias("prev_sales"),
    ).select(
        "yyyymm", "gross_sales", "prev_sales",
        F.when(F.col("prev_sales") == 0, F.lit(0.0))
        .otherwise(F.try_divide((F.col("gross_sales") - F.col("prev_sales")).cast("double"),
                                F.col("prev_sales").cast("double"))).alias("growth"),
    )


def monthly_trend(pnl: DataFrame, grain: str = "month",
                  by: Sequence[str] = ("channel",)) -> DataFrame:
    """Revenue and profit per period key and group, with the same period a year earlier.

    ``grain`` 'month' keys by ``yyyymm``; 'week' keys by year × 100 + Monday-based
    week.  Each row is emitted once as current and once shifted a year forward
    as prior, then one aggregate combines them, so groups seen only last year
    keep a row.
    """
    dated = pnl.where(F.col("order_date").isNotNull())
    if grain == "month":
        key = F.year("order_date") * 100 + F.month("order_date")
        shifted = F.year(F.add_months("order_date", 12)) * 100 + F.month(F.add_months("order_date", 12))
        name = "yyyymm"
    elif grain == "week":
        key = F.year("order_date") * 100 + monday_week("order_date")
        shifted = key + 100
        name = "yyyyww"
    else:
        raise ValueError("grain must be 'month' or 'week'")
    both = dated.select(
        *by, "revenue", "gross_profit",
        F.explode(F.array(
            F.struct(key.cast("int").alias("k"), F.lit(CURRENT).alias("period")),
            F.struct(shifted.cast("int").alias("k"), F.lit(PRIOR).alias("period")),
        )).alias("t"),
    ).select(*by, "revenue", "gross_profit", "t.k", "t.period")
    agg = both.groupBy(F.col("k").alias(name), *by).agg(
        F.coalesce(F.sum(in_period(CURRENT, "revenue")), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum(in_period(CURRENT, "gross_profit")), F.lit(0)).cast(MONEY)
        .alias("gross_profit"),
        F.coalesce(F.sum(in_period(PRIOR, "revenue")), F.lit(0)).cast(MONEY)
        .alias("revenue_prior"),
        F.coalesce(F.sum(in_period(PRIOR, "gross_profit")), F.lit(0)).cast(MONEY)
        .alias("gross_profit_prior"),
    )
    return agg


def transport_weeks(pnl: DataFrame) -> DataFrame:
    """Parcels, outbound cost and cost rates per week, with the same week a year earlier.

    Parcels count in the week of their order.  A week is in the result when it or the same week a year
    earlier has orders, up to the latest week with orders.
    """
    sums = ("revenue", "parcels", "outbound", "duties", "supplies")
    weeks = pnl.where("order_date is not null").groupBy(
        F.year("order_date").alias("year"), monday_week("order_date").alias("week")).agg(
        *[F.sum(c).alias(c) for c in sums])
    # From here on there is one row per week.
    latest = weeks.withColumn("_last", F.max(F.struct("year", "week")).over(Window.partitionBy()))
    both = latest.select("week", *sums, "_last", F.explode(F.array(
        F.struct(F.col("year"), F.lit(CURRENT).alias("period")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(PRIOR).alias("period")))).alias("t")).select(
        "t.year", "week", *sums, "_last", "t.period").where(F.struct("year", "week") <= F.col("_last"))
    g = both.groupBy("year", "week").agg(*[
        F.coalesce(F.sum(in_period(period, c)), F.lit(0)).alias(c + end)
        for c in sums for period, end in ((CURRENT, ""), (PRIOR, "_prior"))])
    return g.select(
        "year", "week", *[F.col("parcels" + end).cast("bigint").alias("parcels" + end) for end in ("", "_prior")],
        *[F.col("outbound" + end).cast(MONEY).alias("outbound" + end) for end in ("", "_prior")],
        *[ratio_or_zero(c + end, "revenue" + end).alias(f"{c}_rate{end}")
          for c in ("outbound", "duties", "supplies") for end in ("", "_prior")])


def year_to_date(pnl: DataFrame, metric: str = "gross_profit",
                 by: Sequence[str] = ("channel",)) -> DataFrame:
    """Daily sums and their running total within each calendar year per group.

    Daily totals are aggregated first; the window then holds at most 366 rows
    per (group, year) partition.
    """
    daily = pnl.where(F.col("order_date").isNotNull()).groupBy(
        *by, F.col("order_date").alias("date")).agg(F.sum(metric).cast(MONEY).alias(metric))
    w = (Window.partitionBy(*by, F.year("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(*by, "date", metric, F.sum(metric).over(w).cast(MONEY)
                        .alias(f"ytd_{metric}"))


def _reference_sql():
    from profitlens.functions.sqltext import msum, ratio, ratio0
    from profitlens.operators.facts import pnl_sql
    start, end = period_bounds("2026-06-30")
    tagged = f"""
, t AS (
  SELECT *, CASE WHEN order_date BETWEEN DATE '{start}' AND DATE '{end}' THEN 'current'
                 WHEN CAST(order_date + INTERVAL 12 MONTH AS DATE) BETWEEN DATE '{start}'
                      AND DATE '{end}' THEN 'prior' END AS period
  FROM pnl WHERE order_date IS NOT NULL),
  tp AS (SELECT * FROM t WHERE period IS NOT NULL)"""

    def cur(x):
        return f"sum(CASE WHEN period = 'current' THEN {x} END)"

    def pri(x):
        return f"sum(CASE WHEN period = 'prior' THEN {x} END)"

    q = {}
    q["channel_year_over_year"] = pnl_sql(tagged + f"""
, g AS (
  SELECT channel,
         count(*) FILTER (WHERE period = 'current') AS orders,
         count(*) FILTER (WHERE period = 'prior') AS orders_prior,
         CAST(coalesce({cur('units')}, 0) AS BIGINT) AS units,
         CAST(coalesce({pri('units')}, 0) AS BIGINT) AS units_prior,
         CAST(coalesce({cur('revenue')}, 0) AS DECIMAL(18,4)) AS revenue,
         CAST(coalesce({pri('revenue')}, 0) AS DECIMAL(18,4)) AS revenue_prior,
         CAST(coalesce({cur('gross_profit')}, 0) AS DECIMAL(18,4)) AS gross_profit,
         CAST(coalesce({pri('gross_profit')}, 0) AS DECIMAL(18,4)) AS gross_profit_prior
  FROM tp GROUP BY channel)
SELECT channel, orders, orders_prior, {ratio('orders - orders_prior', 'orders_prior')} AS orders_pct,
       units, units_prior, {ratio('units - units_prior', 'units_prior')} AS units_pct,
       revenue, revenue_prior, CAST(revenue - revenue_prior AS DECIMAL(18,4)) AS revenue_delta,
       {ratio('revenue - revenue_prior', 'revenue_prior')} AS revenue_pct,
       gross_profit, gross_profit_prior,
       CAST(gross_profit - gross_profit_prior AS DECIMAL(18,4)) AS gross_profit_delta,
       {ratio('gross_profit - gross_profit_prior', 'gross_profit_prior')} AS gross_profit_pct,
       {ratio0('gross_profit', 'revenue')} AS margin_rate,
       {ratio0('gross_profit_prior', 'revenue_prior')} AS margin_rate_prior,
       ({ratio0('gross_profit', 'revenue')} - {ratio0('gross_profit_prior', 'revenue_prior')})
         * 10000 AS margin_bps
FROM g""")
    q["month_over_month_sales"] = pnl_sql(f"""
, m AS (SELECT date_trunc('month', order_date) AS m, coalesce(sum(sales), 0) AS s
        FROM orders_c WHERE order_date IS NOT NULL GROUP BY 1),
  months AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m),
                                           INTERVAL 1 MONTH)) AS m),
  dense AS (SELECT CAST(months.m AS DATE) AS m,
                   CAST(coalesce(m.s, 0) AS DECIMAL(18,4)) AS gross_sales
            FROM months LEFT JOIN m ON CAST(m.m AS DATE) = CAST(months.m AS DATE)),
  lagged AS (SELECT m, gross_sales,
                    CAST(coalesce(lag(gross_sales) OVER (ORDER BY m), 0) AS DECIMAL(18,4))
                      AS prev_sales FROM dense)
SELECT CAST(year(m) * 100 + month(m) AS INTEGER) AS yyyymm, gross_sales, prev_sales,
       {ratio0('gross_sales - prev_sales', 'prev_sales')} AS growth
FROM lagged""")
    q["monthly_trend_with_prior_year"] = pnl_sql("""
, both_ AS (
  SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS yyyymm, channel,
         revenue AS r, gross_profit AS g, 0 AS prior FROM pnl WHERE order_date IS NOT NULL
  UNION ALL
  SELECT CAST(year(order_date) * 100 + month(order_date) + 100 AS INTEGER), channel,
         revenue, gross_profit, 1 FROM pnl WHERE order_date IS NOT NULL)
SELECT yyyymm, channel,
       CAST(coalesce(sum(r) FILTER (WHERE prior = 0), 0) AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(sum(g) FILTER (WHERE prior = 0), 0) AS DECIMAL(18,4)) AS gross_profit,
       CAST(coalesce(sum(r) FILTER (WHERE prior = 1), 0) AS DECIMAL(18,4)) AS revenue_prior,
       CAST(coalesce(sum(g) FILTER (WHERE prior = 1), 0) AS DECIMAL(18,4)) AS gross_profit_prior
FROM both_ GROUP BY yyyymm, channel""")
    q["margin_year_to_date"] = pnl_sql("""
, d AS (SELECT channel, order_date AS date, sum(gross_profit) AS gp FROM pnl
        WHERE order_date IS NOT NULL GROUP BY channel, order_date)
SELECT channel, date, CAST(gp AS DECIMAL(18,4)) AS gross_profit,
       CAST(sum(gp) OVER (PARTITION BY channel, year(date) ORDER BY date) AS DECIMAL(18,4))
         AS ytd_gross_profit
FROM d""")
    q["pnl_bridge"] = pnl_sql(tagged + f"""
, s AS (SELECT {', '.join(f"coalesce({cur(c)}, 0) AS {c}, coalesce({pri(c)}, 0) AS {c}_p"
                          for c in ('net_sales', 'net_shipping', *COST_TERMS_SQL, 'gross_profit'))}
        FROM tp)
SELECT step, line, CAST(value AS DECIMAL(18,4)) AS value FROM (
  SELECT 0 AS step, 'prior_gross_profit' AS line, gross_profit_p AS value FROM s
  UNION ALL SELECT 1, 'net_sales', net_sales - net_sales_p FROM s
  UNION ALL SELECT 2, 'net_shipping', net_shipping - net_shipping_p FROM s
  {' '.join(f"UNION ALL SELECT {i}, '{c}', -({c} - {c}_p) FROM s"
            for i, c in enumerate(COST_TERMS_SQL, start=3))}
  UNION ALL SELECT 11, 'gross_profit', gross_profit FROM s)""")
    week = ("CAST(year(order_date) * 100 + floor((dayofyear(order_date) - 1 "
            "+ isodow(CAST(date_trunc('year', order_date) AS DATE)) - 1) / 7) + 1 AS INTEGER)")
    rates = ", ".join(f"{ratio0(f'coalesce({t}.{c}, 0)', f'{t}.revenue')} AS {c}_rate{end}"
                      for c in ("outbound", "duties", "supplies") for t, end in (("a", ""), ("b", "_prior")))
    q["transport_weekly_cards"] = pnl_sql(f"""
, w AS (SELECT {week} AS k, sum(revenue) AS revenue, sum(parcels) AS parcels, sum(outbound) AS outbound,
               sum(duties) AS duties, sum(supplies) AS supplies
        FROM pnl WHERE order_date IS NOT NULL GROUP BY 1),
  ks AS (SELECT k FROM w UNION SELECT k + 100 FROM w WHERE k + 100 <= (SELECT max(k) FROM w))
SELECT CAST(ks.k // 100 AS INTEGER) AS year, CAST(ks.k % 100 AS INTEGER) AS week,
       CAST(coalesce(a.parcels, 0) AS BIGINT) AS parcels, CAST(coalesce(b.parcels, 0) AS BIGINT) AS parcels_prior,
       CAST(coalesce(a.outbound, 0) AS DECIMAL(18,4)) AS outbound,
       CAST(coalesce(b.outbound, 0) AS DECIMAL(18,4)) AS outbound_prior, {rates}
FROM ks LEFT JOIN w a ON a.k = ks.k LEFT JOIN w b ON b.k = ks.k - 100""")
    q["weekly_trend_with_prior_year"] = pnl_sql(f"""
, both_ AS (
  SELECT {week} AS yyyyww, channel, revenue AS r, gross_profit AS g, 0 AS prior FROM pnl
  WHERE order_date IS NOT NULL
  UNION ALL
  SELECT {week} + 100, channel, revenue, gross_profit, 1 FROM pnl WHERE order_date IS NOT NULL)
SELECT yyyyww, channel,
       CAST(coalesce(sum(r) FILTER (WHERE prior = 0), 0) AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(sum(g) FILTER (WHERE prior = 0), 0) AS DECIMAL(18,4)) AS gross_profit,
       CAST(coalesce(sum(r) FILTER (WHERE prior = 1), 0) AS DECIMAL(18,4)) AS revenue_prior,
       CAST(coalesce(sum(g) FILTER (WHERE prior = 1), 0) AS DECIMAL(18,4)) AS gross_profit_prior
FROM both_ GROUP BY yyyyww, channel""")
    return q


COST_TERMS_SQL = (
    "goods", "inbound", "outbound", "duties", "commissions", "supplies", "returns", "generic",
)
REFERENCE_SQL = _reference_sql()
