"""Report pages as numeric DataFrames, all over the trailing year ending ``as_of``.

Each page function returns a dict of named tables; the first entry is the
page's main table.  Pages only compose operators, so every table is one lazy
plan over the shared model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import MONEY, growth, money_sum, ratio_or_null, ratio_or_zero, zero_if_null
from profitlens.functions.rules import channel_sort
from profitlens.operators.bridges import dimension_bridge, pnl_bridge
from profitlens.operators.losses import (
    loss_summary,
    margin_by_band,
    peer_cost_medians,
    tipping_cost,
)
from profitlens.operators.metrics import isbn_item_pnl, unit_economics, unit_flags_per_order
from profitlens.operators.periods import (
    CURRENT,
    PRIOR,
    compare_periods,
    margin_change_bps,
    in_period,
    monthly_trend,
    period_bounds,
    tag_periods,
    trailing_period,
)
from profitlens.operators.ranking import (
    top_isbns_per_group,
    top_losing_orders,
    top_orders_by_revenue,
    top_with_rest,
)
from profitlens.plans.model import ProfitModel, slice_facts

AS_OF = "2026-06-30"
LEADERBOARD_CHANNELS = ("B2C", "B2B", "Marketplaces")
SEGMENT_LINES = ("net_sales", "goods", "revenue", "returns", "inbound", "outbound", "duties",
                 "supplies", "generic", "gross_profit")


def _dated(pnl: DataFrame) -> DataFrame:
    return pnl.where(F.col("order_date").isNotNull())


def channel_overview(model: ProfitModel, as_of: str | dt.date = AS_OF,
                     channels: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """General page: per channel and in total, orders, units, revenue, profit and margin
    with prior year, cancellation rate; KPI cards; monthly trend over two years, each month with the
    same one a year earlier.  ``channels`` limits the page to some.

    The tables read the P&L from its checkpoint, so that writing them matches the invoices once."""
    pnl = _dated(model.pnl_checkpointed)
    if channels is not None:
        pnl = pnl.where(F.col("channel").isin(*channels))
    tagged = tag_periods(pnl, as_of)
    c = compare_periods(tagged, ["channel"], with_total=True)
    units = unit_flags_per_order(model.unit_statuses).select("order_id", "units", "cancelled_units")
    cur = tagged.where(F.col("period") == CURRENT).select("order_id", "channel").join(
        units.hint("merge"), "order_id", "inner")
    canc = cur.rollup("channel").agg(
        F.grouping("channel").alias("_g"),
        F.sum("units").alias("_u"), F.sum("cancelled_units").alias("_cu")).select(
        F.when(F.col("_g") == 0, F.col("channel")).alias("_ch"), "_u", "_cu")
    j = c.join(canc, c.channel.eqNullSafe(canc._ch), "left")
    table = j.select(
        "channel", "orders", "orders_prior", "units", "units_prior",
        "revenue", "revenue_prior", growth("revenue", "revenue_prior").alias("revenue_pct"),
        "gross_profit", "gross_profit_prior",
        growth("gross_profit", "gross_profit_prior").alias("gross_profit_pct"),
        F.when(F.col("revenue") == 0, 0.0).otherwise(ratio_or_null("gross_profit", "revenue"))
        .alias("margin_rate"),
        margin_change_bps("gross_profit", "revenue", "gross_profit_prior", "revenue_prior")
        .alias("margin_bps"),
        ratio_or_null("_cu", "_u").alias("cancellation_rate"),
    )
    kpis = table.where(F.col("channel").isNull()).drop("channel")
    first, last = (d.year * 100 + d.month for d in period_bounds(as_of, months=24))
    trend = monthly_trend(pnl, grain="month").where(F.col("yyyymm").between(first, last))
    return {"channels": table, "kpis": kpis, "trend": trend}


def segment_pnl(model: ProfitModel, as_of: str | dt.date, channel: str, dim: str) -> DataFrame:
    """Thirteen-column P&L per ``dim`` for one channel, every member listed, with a total."""
    pnl = _dated(model.pnl).where(F.col("channel") == channel)
    c = compare_periods(tag_periods(pnl, as_of), [dim], sums=SEGMENT_LINES, counts=False,
                        with_total=True)
    return c.select(
        dim, F.col("net_sales").alias("sales"), "goods",
        (F.col("revenue") - F.col("goods")).cast(MONEY).alias("product_profit"),
        "returns", "inbound", F.col("outbound").alias("shipping"), "duties", "supplies",
        "generic", "gross_profit",
        growth("revenue", "revenue_prior").alias("revenue_pct"),
        growth("gross_profit", "gross_profit_prior").alias("gross_profit_pct"),
        margin_change_bps("gross_profit", "revenue", "gross_profit_prior", "revenue_prior")
        .alias("margin_bps"),
    )


def leaderboards(model: ProfitModel, as_of: str | dt.date = AS_OF,
                 channels=LEADERBOARD_CHANNELS, n: int = 10) -> dict[str, DataFrame]:
    """Top orders, ISBNs and losing orders per channel over the trailing year.

    The ``board`` table stacks the three boards in one long table.
    """
    pnl = trailing_period(_dated(model.pnl), as_of).where(F.col("channel").isin(*channels))
    orders = top_orders_by_revenue(pnl, n)
    losing = top_losing_orders(pnl, n)
    cur_orders = pnl.select("order_id", "channel")
    items = model.items.drop("source").join(cur_orders, "order_id", "inner")
    # One pass over the units for all channels: ISBN totals per (channel, ISBN), then a
    # per-channel top-n.
    isbn = top_isbns_per_group(isbn_item_pnl(items, by=("channel",)), "channel", n)
    board = (
        orders.select(F.lit("top_orders").alias("board"), "channel", "rank",
                      F.col("order_id").cast("string").alias("key"), "units",
                      F.col("revenue").alias("value"), "gross_profit")
        .unionByName(isbn.select(F.lit("top_isbns").alias("board"), "channel", "rank",
                                 F.col("isbn").alias("key"), "units",
                                 F.col("item_revenue").alias("value"),
                                 F.lit(None).cast(MONEY).alias("gross_profit")))
        .unionByName(losing.select(F.lit("top_losses").alias("board"), "channel", "rank",
                                   F.col("order_id").cast("string").alias("key"), "units",
                                   F.col("revenue").alias("value"), "gross_profit"))
    )
    return {"board": board, "top_orders": orders, "top_isbns": isbn, "top_losses": losing}


def bridge_pages(model: ProfitModel, as_of: str | dt.date = AS_OF) -> dict[str, DataFrame]:
    """B2C country bridges of revenue and gross profit, the P&L bridge and unit economics.

    The page stacks five aggregates with different groupings over the P&L, so
    the P&L is read from its checkpoint rather than recomputed per branch.
    """
    b2c = _dated(model.pnl_checkpointed).where(F.col("channel") == "B2C")
    revenue = dimension_bridge(b2c, as_of, "revenue")
    profit = dimension_bridge(b2c, as_of, "gross_profit")
    pnl = pnl_bridge(model.pnl_checkpointed, as_of)
    units = unit_economics(trailing_period(_dated(model.pnl_checkpointed), as_of))
    stacked = (revenue.select(F.lit("b2c_revenue").alias("bridge"), "step", "label", "value")
               .unionByName(profit.select(F.lit("b2c_gross_profit").alias("bridge"), "step",
                                          "label", "value"))
               .unionByName(pnl.select(F.lit("pnl").alias("bridge"), "step",
                                       F.col("line").alias("label"), "value"))
               .unionByName(_unit_panel(units)))
    return {"bridges": stacked, "b2c_revenue": revenue, "b2c_gross_profit": profit,
            "pnl": pnl, "unit_economics": units}


UNIT_PANEL_METRICS = ("avg_basket", "product_margin_rate", "outbound_per_unit", "outbound_rate",
                      "duties_per_unit", "duties_rate", "profit_per_unit")


def _unit_panel(units: DataFrame) -> DataFrame:
    """Unit-economics panel as bridge rows: step = channel sort order, label =
    'channel metric', value rounded to four decimals (rates to a basis point)."""
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                     for m in UNIT_PANEL_METRICS])
    return units.select("channel", F.explode(rows).alias("r")).select(
        F.lit("unit_economics").alias("bridge"), channel_sort("channel").alias("step"),
        F.concat_ws(" ", "channel", "r.metric").alias("label"),
        F.round("r.v", 4).cast(MONEY).alias("value"))


def transport_page(model: ProfitModel, as_of: str | dt.date = AS_OF) -> dict[str, DataFrame]:
    """Parcels, outbound, duties and supplies per carrier and in total, with prior year
    and, on the total row, cost rates over the period's revenue."""
    orders = model.orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    parcels = model.retained.join(orders, "order_id", "inner").withColumn("units", F.lit(1))
    tagged = tag_periods(parcels, as_of).withColumnRenamed("retained_cost", "outbound") \
        .withColumnRenamed("duties_taxes_eur", "duties") \
        .withColumnRenamed("shipping_supply_cost_eur", "supplies")
    c = compare_periods(tagged, ["carrier"], sums=("outbound", "duties", "supplies"),
                        with_total=True)
    # One number: the period's revenue that the total row's cost rates divide by.
    revenue = trailing_period(_dated(model.pnl), as_of).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_rev")).first()["_rev"]
    j = c.withColumn("_rev", F.lit(revenue).cast(MONEY))
    total = F.col("_gid") == 1
    table = j.select(
        "carrier", F.col("orders").alias("parcels"), F.col("orders_prior").alias("parcels_prior"),
        "outbound", "outbound_prior", "duties", "duties_prior", "supplies", "supplies_prior",
        F.when(total, ratio_or_null("outbound", "_rev")).alias("outbound_rate"),
        F.when(total, ratio_or_null("duties", "_rev")).alias("duties_rate"),
        F.when(total, ratio_or_null("supplies", "_rev")).alias("supplies_rate"),
    )
    return {"carriers": table}


def loss_page(model: ProfitModel, as_of: str | dt.date = AS_OF) -> dict[str, DataFrame]:
    """Losses by tipping cost and channel over the trailing year (medians from all
    orders), the period's loss totals and margin by basket band."""
    pnl = model.pnl_checkpointed
    tip = tipping_cost(pnl, peer_cost_medians(pnl))
    period = trailing_period(tip.where(F.col("order_date").isNotNull()), as_of)
    g = period.groupBy("cause", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_profit").cast(MONEY).alias("loss"))
    # The (cause, channel) table has at most nine causes × five channels rows.
    all_ = Window.partitionBy()
    table = g.select("cause", "channel", "orders", "loss",
                     (F.col("orders") / F.sum("orders").over(all_)).alias("share_orders"),
                     ratio_or_null("loss", F.sum("loss").over(all_)).alias("share_loss"))
    current = trailing_period(_dated(pnl), as_of)
    return {"causes": table, "totals": loss_summary(current), "bands": margin_by_band(current)}


#: Channels of the dashboard's pages.
PAGES = {"general": ("B2C", "B2B", "Marketplaces"), "b2c": ("B2C",), "b2b": ("B2B",),
         "marketplaces": ("Marketplaces",), "shop": ("Shop",)}


def kpi_cards(pnl: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Units, revenue, gross profit and margin of every page, with prior year and change.

    One pass adds up all pages; a page without orders has zeros.  The margin changes in basis points,
    the others by a share, null when there was nothing a year earlier.
    """
    def total(page: str, measure: str, period: str):
        on_page = F.when(F.col("channel").isin(*PAGES[page]), F.col(measure))
        return F.coalesce(F.sum(in_period(period, on_page)), F.lit(0)).cast("double")

    sums = tag_periods(_dated(pnl), as_of).agg(*[
        F.struct(*[total(page, m, period).alias(m + end) for m in ("units", "revenue", "gross_profit")
                   for period, end in ((CURRENT, ""), (PRIOR, "_prior"))]).alias(page) for page in PAGES])
    pages = sums.select(F.explode(F.array(*[
        F.struct(F.lit(page).alias("page"), F.col(page).alias("s")) for page in PAGES])).alias("p")).select("p.page", "p.s.*")
    margin = ratio_or_zero("gross_profit", "revenue"), ratio_or_zero("gross_profit_prior", "revenue_prior")
    cards = [F.struct(F.lit(m).alias("kpi"), F.col(m).alias("current"), F.col(m + "_prior").alias("prior"),
                      growth(m, m + "_prior").alias("change")) for m in ("units", "revenue", "gross_profit")]
    cards.append(F.struct(F.lit("gross_margin").alias("kpi"), margin[0].alias("current"), margin[1].alias("prior"),
                          ((margin[0] - margin[1]) * 10000).alias("change")))
    return pages.select("page", F.explode(F.array(*cards)).alias("c")).select("page", "c.*")


def dashboard(model: ProfitModel, as_of: str | dt.date = AS_OF) -> dict[str, DataFrame]:
    """All tables of all pages over one state of the inputs."""
    m = model.pinned()
    tables = {"kpi_cards": kpi_cards(m.pnl, as_of)}
    for page in ("general", "shop"):
        overview = channel_overview(m, as_of, PAGES[page])
        tables |= {f"{page}_channels": overview["channels"], f"{page}_trend": overview["trend"]}
    tables |= {
        "b2c_countries": top_with_rest(m.pnl.where(F.col("channel") == "B2C"), as_of),
        "b2b_countries": segment_pnl(m, as_of, "B2B", "country"),
        "marketplaces": segment_pnl(m, as_of, "Marketplaces", "source"),
    }
    pages = {"leaderboards": leaderboards(m, as_of), "bridges": bridge_pages(m, as_of),
             "losses": loss_page(m, as_of), "transport": transport_page(m, as_of)}
    return tables | {f"{page}_{name}": table for page, own in pages.items() for name, table in own.items()}


def filtered_months(model: ProfitModel, as_of: str | dt.date, channel: str, country: str, carrier: str,
                    language: str) -> DataFrame:
    """The trailing year per month under all filters of the dashboard; see :func:`slice_facts`.

    The language changes only ``units``; the carrier changes parcels, invoice lines and the transport
    costs that the profit bears, never orders, revenue or units.
    """
    start, end = period_bounds(as_of)
    facts = slice_facts(model, str(start), str(end), (channel,), (country,), (carrier,), (language,))
    units = facts["items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("_units"))
    parcels = facts["parcels"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_parcels"), F.sum("retained_cost").alias("_outbound"),
        F.sum(zero_if_null("duties_taxes_eur") + zero_if_null("shipping_supply_cost_eur")).alias("_other"))
    lines = facts["invoice_lines"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("cost").alias("_cost"))
    j = facts["orders"]
    for child in (units, parcels, lines):
        j = j.join(child, "order_id", "left")
    profit = F.col("revenue") - sum((F.col(c) for c in ("goods", "inbound", "commissions", "returns", "generic")), F.lit(0))
    return j.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("units"), F.coalesce(F.sum("_parcels"), F.lit(0)).alias("parcels"),
        money_sum("_outbound").alias("outbound"), F.coalesce(F.sum("_lines"), F.lit(0)).alias("invoice_lines"),
        money_sum("_cost").alias("invoiced_cost"),
        money_sum(profit - zero_if_null("_outbound") - zero_if_null("_other")).alias("gross_profit"))


def _reference_sql():
    from profitlens.functions.sqltext import msum, ratio, ratio0
    from profitlens.operators.facts import pnl_sql
    from profitlens.operators.losses import REFERENCE_SQL as LOSS_SQL
    from profitlens.operators.periods import period_bounds
    start, end = period_bounds(AS_OF)
    period = (f"CASE WHEN {{d}} BETWEEN DATE '{start}' AND DATE '{end}' THEN 'current' "
              f"WHEN CAST({{d}} + INTERVAL 12 MONTH AS DATE) BETWEEN DATE '{start}' "
              f"AND DATE '{end}' THEN 'prior' END")

    def cur(x):
        return f"coalesce(sum({x}) FILTER (WHERE period = 'current'), 0)"

    def pri(x):
        return f"coalesce(sum({x}) FILTER (WHERE period = 'prior'), 0)"

    tagged = f"""
, tp AS (SELECT * FROM (SELECT *, {period.format(d='order_date')} AS period FROM pnl
                        WHERE order_date IS NOT NULL) WHERE period IS NOT NULL)"""
    q = {}
    q["channel_overview_report"] = pnl_sql(tagged + f"""
, u AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE status <> 'live') AS c FROM items_e
        WHERE order_id IS NOT NULL GROUP BY order_id),
  g AS (SELECT channel, count(*) FILTER (WHERE period = 'current') AS orders,
               count(*) FILTER (WHERE period = 'prior') AS orders_prior,
               CAST({cur('tp.units')} AS BIGINT) AS units, CAST({pri('tp.units')} AS BIGINT) AS units_prior,
               CAST({cur('revenue')} AS DECIMAL(18,4)) AS revenue,
               CAST({pri('revenue')} AS DECIMAL(18,4)) AS revenue_prior,
               CAST({cur('gross_profit')} AS DECIMAL(18,4)) AS gross_profit,
               CAST({pri('gross_profit')} AS DECIMAL(18,4)) AS gross_profit_prior,
               {ratio("sum(u.c) FILTER (WHERE period = 'current')",
                      "sum(u.n) FILTER (WHERE period = 'current')")} AS cancellation_rate
        FROM tp LEFT JOIN u ON u.order_id = tp.order_id GROUP BY ROLLUP (channel))
SELECT channel, orders, orders_prior, units, units_prior, revenue, revenue_prior,
       {ratio('revenue - revenue_prior', 'revenue_prior')} AS revenue_pct,
       gross_profit, gross_profit_prior,
       {ratio('gross_profit - gross_profit_prior', 'gross_profit_prior')} AS gross_profit_pct,
       {ratio0('gross_profit', 'revenue')} AS margin_rate,
       ({ratio0('gross_profit', 'revenue')} - {ratio0('gross_profit_prior', 'revenue_prior')})
         * 10000 AS margin_bps,
       cancellation_rate
FROM g""")

    def segment(channel: str, dim: str) -> str:
        lines = ", ".join(f"CAST({cur(c)} AS DECIMAL(18,4)) AS {a}" for c, a in (
            ("net_sales", "sales"), ("goods", "goods"), ("revenue - goods", "product_profit"),
            ("returns", "returns"), ("inbound", "inbound"), ("outbound", "shipping"),
            ("duties", "duties"), ("supplies", "supplies"), ("generic", "generic"),
            ("gross_profit", "gross_profit")))
        return pnl_sql(tagged + f"""
, g AS (SELECT {dim}, {lines},
               {cur('revenue')} AS r, {pri('revenue')} AS rp,
               {cur('gross_profit')} AS gp, {pri('gross_profit')} AS gpp
        FROM tp WHERE channel = '{channel}' GROUP BY ROLLUP ({dim}))
SELECT {dim}, sales, goods, product_profit, returns, inbound, shipping, duties, supplies, generic,
       gross_profit, {ratio('r - rp', 'rp')} AS revenue_pct, {ratio('gp - gpp', 'gpp')} AS gross_profit_pct,
       ({ratio0('gp', 'r')} - {ratio0('gpp', 'rp')}) * 10000 AS margin_bps
FROM g""")

    pages = "(VALUES " + ", ".join(f"('{page}', '{c}')" for page, own in PAGES.items() for c in own) + ") v(page, channel)"
    kpis = ", ".join(f"coalesce(sum({m}) FILTER (WHERE period = '{p}'), 0) AS {m}{e}"
                     for m in ("units", "revenue", "gross_profit") for p, e in (("current", ""), ("prior", "_prior")))
    margins = ratio0("gross_profit", "revenue"), ratio0("gross_profit_prior", "revenue_prior")
    q["publish_dashboard"] = pnl_sql(tagged + f"""
, g AS (SELECT page, {kpis} FROM {pages} LEFT JOIN tp ON tp.channel = v.channel GROUP BY page)
""" + " UNION ALL ".join(f"""
SELECT page, '{m}' AS kpi, CAST({m} AS DOUBLE) AS current, CAST({m}_prior AS DOUBLE) AS prior,
       {ratio(f'{m} - {m}_prior', f'{m}_prior')} AS change FROM g""" for m in ("units", "revenue", "gross_profit")) + f"""
UNION ALL SELECT page, 'gross_margin', {margins[0]}, {margins[1]}, ({margins[0]} - {margins[1]}) * 10000 FROM g""")
    costs = "goods - inbound - commissions - returns - generic"
    q["filtered_dashboard"] = pnl_sql(f"""
, kept AS (SELECT * FROM pnl WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}' AND channel = 'B2C' AND country = 'FR'),
  sent AS (SELECT r.*, k.yyyymm FROM retained r JOIN kept k ON k.order_id = r.order_id WHERE r.carrier = 'La Poste'),
  o AS (SELECT yyyymm, count(*) AS orders, sum(revenue) AS revenue, sum(revenue - {costs}) AS profit FROM kept GROUP BY 1),
  u AS (SELECT yyyymm, count(*) AS units FROM items_e i JOIN kept k ON k.order_id = i.order_id WHERE i.language = 'FR' GROUP BY 1),
  p AS (SELECT yyyymm, count(*) AS parcels, coalesce(sum(retained_cost), 0) AS outbound,
               coalesce(sum(duties_taxes_eur), 0) + coalesce(sum(shipping_supply_cost_eur), 0) AS other FROM sent GROUP BY 1),
  l AS (SELECT yyyymm, count(*) AS n, sum(m.cost) AS cost FROM matched m JOIN sent s ON s.parcel_id = m.parcel_id GROUP BY 1)
SELECT CAST(o.yyyymm AS INTEGER) AS yyyymm, o.orders, CAST(o.revenue AS DECIMAL(18,4)) AS revenue, coalesce(u.units, 0) AS units,
       coalesce(p.parcels, 0) AS parcels, CAST(coalesce(p.outbound, 0) AS DECIMAL(18,4)) AS outbound,
       coalesce(l.n, 0) AS invoice_lines, CAST(coalesce(l.cost, 0) AS DECIMAL(18,4)) AS invoiced_cost,
       CAST(o.profit - coalesce(p.outbound, 0) - coalesce(p.other, 0) AS DECIMAL(18,4)) AS gross_profit
FROM o LEFT JOIN u ON u.yyyymm = o.yyyymm LEFT JOIN p ON p.yyyymm = o.yyyymm LEFT JOIN l ON l.yyyymm = o.yyyymm""")
    q["segment_pnl_report"] = segment("Marketplaces", "source")
    q["b2b_country_pnl"] = segment("B2B", "country")
    q["transport_report"] = pnl_sql(f"""
, pp AS (SELECT * FROM (SELECT r.*, {period.format(d='o.order_date')} AS period FROM retained r
                        JOIN orders_c o ON o.order_id = r.order_id WHERE o.order_date IS NOT NULL)
         WHERE period IS NOT NULL),
  rev AS (SELECT coalesce(sum(revenue), 0) AS r FROM pnl
          WHERE order_date BETWEEN DATE '{start}' AND DATE '{end}'),
  g AS (SELECT carrier, grouping(carrier) AS gid,
               count(*) FILTER (WHERE period = 'current') AS parcels,
               count(*) FILTER (WHERE period = 'prior') AS parcels_prior,
               CAST({cur('retained_cost')} AS DECIMAL(18,4)) AS outbound,
               CAST({pri('retained_cost')} AS DECIMAL(18,4)) AS outbound_prior,
               CAST({cur('duties_taxes_eur')} AS DECIMAL(18,4)) AS duties,
               CAST({pri('duties_taxes_eur')} AS DECIMAL(18,4)) AS duties_prior,
               CAST({cur('shipping_supply_cost_eur')} AS DECIMAL(18,4)) AS supplies,
               CAST({pri('shipping_supply_cost_eur')} AS DECIMAL(18,4)) AS supplies_prior
        FROM pp GROUP BY ROLLUP (carrier))
SELECT carrier, parcels, parcels_prior, outbound, outbound_prior, duties, duties_prior, supplies,
       supplies_prior,
       CASE WHEN gid = 1 THEN {ratio('outbound', '(SELECT r FROM rev)')} END AS outbound_rate,
       CASE WHEN gid = 1 THEN {ratio('duties', '(SELECT r FROM rev)')} END AS duties_rate,
       CASE WHEN gid = 1 THEN {ratio('supplies', '(SELECT r FROM rev)')} END AS supplies_rate
FROM g""")
    tipping = LOSS_SQL["tipping_cost"]
    body = tipping[:tipping.rindex("SELECT order_id, peer, gross_profit, cause, gain FROM tipping")]
    q["loss_report"] = body + f"""
, t AS (SELECT t.* FROM tipping t JOIN pnl p ON p.order_id = t.order_id
        WHERE p.order_date BETWEEN DATE '{start}' AND DATE '{end}'),
  g AS (SELECT cause, channel, count(*) AS orders, CAST(sum(gross_profit) AS DECIMAL(18,4)) AS loss
        FROM t GROUP BY cause, channel)
SELECT cause, channel, orders, loss, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share_orders,
       {ratio('loss', 'sum(loss) OVER ()')} AS share_loss
FROM g"""
    return q


REFERENCE_SQL = _reference_sql()
