"""Order revenue and profit spread over the book titles and languages that an order contains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.functions.columns import zero_if_null
from profitlens.functions.rules import isbn_key, language_of_isbn
from profitlens.operators.metrics import unit_flags_per_order


def title_units(items: DataFrame, groups: DataFrame) -> DataFrame:
    """``order_id``, ``isbn`` (its key, '' when unknown), ``language`` and ``units``.

    Units are counted per order and title line before any join, so a bulk order of any size ships one
    row per title line and task, and no join ever meets single units.
    """
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id", "item_group_id").agg(
        F.count(F.lit(1)).alias("n"))
    titles = groups.select(F.col("id").alias("item_group_id"), "isbn")
    return lines.join(titles, "item_group_id", "left").groupBy(
        "order_id", isbn_key("isbn").alias("isbn"), language_of_isbn("isbn").alias("language")).agg(
        F.sum("n").alias("units"))


def allocate(titles: DataFrame, pnl: DataFrame, by: str, amounts: tuple[str, ...]) -> DataFrame:
    """Spread ``amounts`` of every order in equal parts over its units, and total them per ``by``.

    ``pnl`` has ``units``, the number of units of each order.  Units without an order in it are left out,
    and so are orders without units.  Returns ``by``, ``units``, ``orders`` and the amounts.
    """
    parts = titles.groupBy("order_id", by).agg(F.sum("units").alias("n")).join(
        pnl.select("order_id", F.col("units").alias("_all"), *amounts), "order_id")
    return parts.groupBy(by).agg(
        F.sum("n").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"),
        *[F.sum(F.col(a).cast("double") * F.col("n") / F.col("_all")).alias(a) for a in amounts])


def allocate_parcel_costs(items: DataFrame, retained: DataFrame) -> DataFrame:
    """Spread every parcel's outbound cost, duties and supplies in equal parts over the units in it.

    Units without a known parcel bear nothing.  A parcel that no unit names keeps its costs in a row of
    its own with a null ``item_id``, so each cost adds up to its total over all parcels.
    """
    packed = items.select(F.col("id").alias("item_id"), F.col("package_id").alias("parcel_id"))
    units = packed.where("parcel_id is not null").groupBy("parcel_id").agg(F.count(F.lit(1)).alias("_units"))
    costs = {"outbound": "retained_cost", "duties": "duties_taxes_eur", "supplies": "shipping_supply_cost_eur"}
    shares = retained.join(units, "parcel_id", "left").select("parcel_id", *[
        (zero_if_null(c).cast("double") / F.coalesce("_units", F.lit(1))).alias(name) for name, c in costs.items()])
    # Units without a parcel stay out of the join, where they would all meet in one task.
    charged = packed.where("parcel_id is not null").join(shares, "parcel_id", "full").select(
        "item_id", "parcel_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in costs])
    return charged.unionByName(packed.where("parcel_id is null").withColumns({c: F.lit(0.0) for c in costs}))


def adjust_partial_cancellations(statuses: DataFrame, pnl: DataFrame) -> DataFrame:
    """Sales and gross profit of live orders with cancelled units, without the sales of those units.

    ``statuses`` has ``order_id`` and ``status`` of every unit.  Sales are spread over the units in equal
    parts; shipping revenue and all costs stay.
    """
    part = unit_flags_per_order(statuses.where("order_id is not null")).where("has_cancelled and has_live")
    orders = pnl.where(~F.col("cancelled")).select("order_id", "net_sales", "gross_profit")
    sales = F.col("net_sales").cast("double")
    kept = sales * (F.col("units") - F.col("cancelled_units")) / F.col("units")
    return part.join(orders, "order_id").select(
        "order_id", "units", "cancelled_units", "net_sales", kept.alias("adjusted_sales"), "gross_profit",
        (F.col("gross_profit").cast("double") - (sales - kept)).alias("adjusted_profit"))


def _reference_sql() -> dict[str, str]:
    from profitlens.operators.facts import pnl_sql
    return {"allocate_parcel_costs": pnl_sql("""
, n AS (SELECT package_id, count(*) AS units FROM order_items GROUP BY package_id)
SELECT i.id AS item_id, coalesce(i.package_id, r.parcel_id) AS parcel_id,
       coalesce(CAST(r.retained_cost AS DOUBLE) / coalesce(n.units, 1), 0) AS outbound,
       coalesce(CAST(r.duties_taxes_eur AS DOUBLE) / coalesce(n.units, 1), 0) AS duties,
       coalesce(CAST(r.shipping_supply_cost_eur AS DOUBLE) / coalesce(n.units, 1), 0) AS supplies
FROM order_items i FULL JOIN retained r ON r.parcel_id = i.package_id
LEFT JOIN n ON n.package_id = i.package_id"""), "adjust_partial_cancellations": pnl_sql("""
, u AS (SELECT order_id, count(*) AS units, count(*) FILTER (WHERE status <> 'live') AS cancelled_units
        FROM items_e GROUP BY order_id)
SELECT p.order_id, u.units, u.cancelled_units, p.net_sales,
       CAST(p.net_sales AS DOUBLE) * (u.units - u.cancelled_units) / u.units AS adjusted_sales,
       CAST(p.gross_profit AS DECIMAL(18,4)) AS gross_profit,
       CAST(p.gross_profit AS DOUBLE) - CAST(p.net_sales AS DOUBLE) * u.cancelled_units / u.units AS adjusted_profit
FROM pnl p JOIN u ON u.order_id = p.order_id
WHERE NOT p.cancelled AND u.cancelled_units > 0 AND u.cancelled_units < u.units"""),
        "isbn_profit_allocation": pnl_sql("""
SELECT i.isbn_key AS isbn, count(*) AS units, count(DISTINCT i.order_id) AS orders,
       sum(CAST(p.revenue AS DOUBLE) / p.units) AS revenue,
       sum(CAST(p.gross_profit AS DOUBLE) / p.units) AS gross_profit
FROM items_e i JOIN pnl p ON p.order_id = i.order_id GROUP BY i.isbn_key""")}


REFERENCE_SQL = _reference_sql()
