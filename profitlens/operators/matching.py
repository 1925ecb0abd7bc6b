"""Invoice-to-parcel matching and the retained parcel cost.

Matching rule
-------------
Lines and parcels with an empty tracking key take no part.  The candidates of a
line are the parcels with the same key, dated by their order.  The best
candidate has the smallest day gap to the invoice date (10⁹ when either date
is missing), then the smallest parcel id.  A lone candidate is accepted at any
distance; with several, the best is accepted only within the tolerance.

Plan
----
The decision depends only on (key, invoice date), so it is made once per
distinct probe, never per line.  Parcels and probes are first reduced together
to one row per (key, day) holding the number of parcels, the smallest id and
whether a line asks for that day.  One key-partitioned, date-ordered window over
these rows finds all a decision needs: the nearest parcels before and after the
day, the number of candidates and the smallest one.  Parcels and their orders
are so read and shuffled once.  No line is paired with every candidate, so a
placeholder tracking number held by millions of parcels costs one row per
distinct date, not lines × parcels.  The decisions join back to the lines
null-safely on (key, date); repeated lines all keep their row.

All joins are sort-merge joins by hint: compressed files with few columns in use look far smaller
than their rows are, and Spark would broadcast all invoice lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_DATE_GAP = 1_000_000_000
TOLERANCE_DAYS = 7

MATCHED_COLUMNS = (
    "feed", "invoice_no", "invoice_date", "tracking_key", "carrier", "cost", "candidates",
    "parcel_id", "order_id",
)


def resolve_probes(
    probes: DataFrame, parcels_dated: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> DataFrame:
    """Decide the parcel of every distinct probe.

    ``probes`` has ``tracking_key`` and ``invoice_date`` (repeated pairs count once);
    ``parcels_dated`` has ``parcel_id``, ``order_id``, ``tracking_key`` and
    ``parcel_date``.  Returns one row per probe whose key has a parcel, with
    ``candidates``, ``best_delta``, ``parcel_id`` and ``order_id`` (null when rejected).
    """
    parcels = parcels_dated.where(F.col("tracking_key") != "").select(
        "tracking_key", F.col("parcel_date").alias("day"),
        F.struct(F.col("parcel_id").alias("pid"), F.col("order_id").alias("oid")).alias("parcel"))
    asked = probes.select("tracking_key", F.col("invoice_date").alias("day"), F.lit(True).alias("asked"))
    days = parcels.unionByName(asked, allowMissingColumns=True).groupBy("tracking_key", "day").agg(
        F.count("parcel").alias("n"), F.min("parcel").alias("first"), F.max("asked").alias("asked"))

    w = Window.partitionBy("tracking_key").orderBy("day")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parcel = F.when(F.col("first").isNotNull(), F.struct("first.pid", "first.oid", "day"))
    placed = days.select(
        "tracking_key", "day", "asked",
        F.sum("n").over(whole).alias("candidates"), F.min(parcel).over(whole).alias("min_any"),
        F.last(parcel, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("before"),
        F.first(parcel, ignorenulls=True).over(
            w.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("after"),
    ).where(F.col("asked") & (F.col("candidates") > 0))

    def at_gap(gap: Column, parcel: str) -> Column:
        return F.struct(gap.alias("delta"), F.col(f"{parcel}.pid").alias("pid"), F.col(f"{parcel}.oid").alias("oid"))

    # A gap is null when either date is missing; parcels without a date come first in the window.
    before, after = F.datediff("day", "before.day"), F.datediff("after.day", "day")
    resolved = placed.select(
        "tracking_key", F.col("day").alias("invoice_date"), "candidates",
        F.coalesce(
            F.least(F.when(before.isNotNull(), at_gap(before, "before")),
                    F.when(after.isNotNull(), at_gap(after, "after"))),
            at_gap(F.lit(NO_DATE_GAP), "min_any")).alias("best"))
    accepted = (F.col("candidates") == 1) | (F.col("best.delta") <= tolerance_days)
    return resolved.select(
        "tracking_key", "invoice_date", "candidates",
        F.col("best.delta").alias("best_delta"),
        F.when(accepted, F.col("best.pid")).alias("parcel_id"),
        F.when(accepted, F.col("best.oid")).alias("order_id"),
    )


def match_invoice_lines(
    lines: DataFrame,
    parcels_dated: DataFrame,
    tolerance_days: int = TOLERANCE_DAYS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Give each invoice line at most one parcel.

    ``lines`` are typed invoice lines (:func:`ingest_invoices`); lines with an
    empty key leave the output.  Every other line stays, repeats included, with
    its candidate count and the accepted ``parcel_id``/``order_id`` or nulls.
    """
    live = lines.where(F.col("tracking_key") != "")
    decided = resolve_probes(live, parcels_dated, tolerance_days).select(
        F.col("tracking_key").alias("_key"), F.col("invoice_date").alias("_date"),
        "candidates", "parcel_id", "order_id",
    )
    out = live.join(
        decided.hint("merge"),
        (F.col("tracking_key") == F.col("_key")) & F.col("invoice_date").eqNullSafe(F.col("_date")),
        "left",
    )
    return out.select(
        "feed", "invoice_no", "invoice_date", "tracking_key", "carrier", "cost",
        F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates"),
        "parcel_id", "order_id", *keep,
    )


def date_parcels(parcels: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed parcels dated by their order's date (null when the order is unknown)."""
    o = orders.select("order_id", F.col("order_date").alias("parcel_date"))
    return parcels.join(o.hint("merge"), "order_id", "left")


RETAINED_COLUMNS = (
    "parcel_id", "order_id", "invoice_lines", "invoiced_cost", "estimated_cost",
    "retained_cost", "provenance",
)


def cost_with_provenance(lines: Column, invoiced: Column, estimated: Column) -> list[Column]:
    """The cost columns of a parcel: the invoiced sum wins whenever a line matched, even at 0;
    otherwise the estimate, possibly null."""
    matched = lines > 0
    return [
        lines.alias("invoice_lines"),
        invoiced.cast("decimal(18,4)").alias("invoiced_cost"),
        estimated.cast("decimal(18,4)").alias("estimated_cost"),
        F.when(matched, invoiced).otherwise(estimated).cast("decimal(18,4)").alias("retained_cost"),
        F.when(matched, F.lit("invoiced"))
        .when(F.coalesce(estimated, F.lit(0)) != 0, F.lit("estimate"))
        .otherwise(F.lit("none")).alias("provenance"),
    ]


def retained_parcel_cost(
    parcels: DataFrame, matched: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per parcel: matched invoice lines and cost, retained over the backend estimate.

    ``parcels`` has ``parcel_id``, ``order_id`` and ``shipping_cost_eur``.  The
    invoiced sum wins whenever a line matched, even when it sums to 0;
    otherwise the estimate, possibly null.  Lines are summed per parcel before
    the join, so the join is one-to-one.
    """
    per_parcel = (
        matched.where(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(F.count(F.lit(1)).alias("invoice_lines"), F.sum("cost").alias("invoiced_cost"))
    )
    p = parcels.select("parcel_id", "order_id", *dict.fromkeys(("shipping_cost_eur", *keep)))
    j = p.join(per_parcel.hint("merge"), "parcel_id", "left")
    return j.select(
        "parcel_id", "order_id",
        *cost_with_provenance(F.coalesce(F.col("invoice_lines"), F.lit(0)), F.col("invoiced_cost"),
                              F.col("shipping_cost_eur")),
        *keep,
    )


def _matching_ctes() -> dict[str, str]:
    from profitlens.sources.invoices import INVOICE_LINES_SQL
    from profitlens.sources.orders import CONFORMED_ORDERS_SQL
    from profitlens.sources.parcels import CONFORMED_PARCELS_SQL
    return {
        "orders_c": CONFORMED_ORDERS_SQL,
        "parcels_c": CONFORMED_PARCELS_SQL,
        "lines_c": INVOICE_LINES_SQL,
        "lines_n": "SELECT *, row_number() OVER () AS line_no FROM lines_c WHERE tracking_key <> ''",
        "dated": """
SELECT p.parcel_id, p.order_id, p.tracking_key, o.order_date AS parcel_date
FROM parcels_c p LEFT JOIN orders_c o ON o.order_id = p.order_id
WHERE p.tracking_key <> ''""",
        "cands": f"""
SELECT l.line_no, d.parcel_id, d.order_id,
       CASE WHEN l.invoice_date IS NULL OR d.parcel_date IS NULL THEN {NO_DATE_GAP}
            ELSE abs(date_diff('day', d.parcel_date, l.invoice_date)) END AS delta
FROM lines_n l JOIN dated d ON d.tracking_key = l.tracking_key""",
        "ranked": """
SELECT *, count(*) OVER (PARTITION BY line_no) AS n,
       row_number() OVER (PARTITION BY line_no ORDER BY delta, parcel_id) AS rn
FROM cands""",
        "matched": f"""
SELECT l.feed, l.invoice_no, l.invoice_date, l.tracking_key, l.carrier, l.cost,
       coalesce(r.n, 0) AS candidates,
       CASE WHEN r.n = 1 OR r.delta <= {TOLERANCE_DAYS} THEN r.parcel_id END AS parcel_id,
       CASE WHEN r.n = 1 OR r.delta <= {TOLERANCE_DAYS} THEN r.order_id END AS order_id,
       l.layout, l.country, l.weight_kg
FROM lines_n l LEFT JOIN ranked r ON r.line_no = l.line_no AND r.rn = 1""",
        "retained": """
SELECT p.parcel_id, p.order_id, coalesce(m.n, 0) AS invoice_lines,
       CAST(m.c AS DECIMAL(18,4)) AS invoiced_cost, p.shipping_cost_eur AS estimated_cost,
       CAST(CASE WHEN coalesce(m.n, 0) > 0 THEN m.c ELSE p.shipping_cost_eur END AS DECIMAL(18,4))
         AS retained_cost,
       CASE WHEN coalesce(m.n, 0) > 0 THEN 'invoiced'
            WHEN coalesce(p.shipping_cost_eur, 0) <> 0 THEN 'estimate' ELSE 'none' END AS provenance,
       p.tracking_key, p.weight_kg, p.carrier, p.shipping_cost_eur, p.duties_taxes_eur,
       p.shipping_supply_cost_eur
FROM parcels_c p
LEFT JOIN (SELECT parcel_id, count(*) AS n, sum(cost) AS c FROM matched
           WHERE parcel_id IS NOT NULL GROUP BY parcel_id) m ON m.parcel_id = p.parcel_id""",
    }


MATCHING_CTES = _matching_ctes()


def _sql(body: str) -> str:
    from profitlens.functions.sqltext import with_ctes
    return with_ctes(MATCHING_CTES, body)


# Reference query of match_invoice_lines: every line ranks all its candidates.
MATCH_INVOICE_LINES_SQL = _sql(
    "SELECT feed, invoice_no, invoice_date, tracking_key, carrier, cost, candidates, "
    "parcel_id, order_id FROM matched")

# Reference query of retained_parcel_cost.
RETAINED_PARCEL_COST_SQL = _sql(
    "SELECT parcel_id, order_id, invoice_lines, invoiced_cost, estimated_cost, retained_cost, "
    "provenance FROM retained")

# Reference query of the streamed parcel cost table: once every line has arrived it
# equals the retained cost of the batch rule.
INVOICE_COST_STREAM_SQL = _sql(
    "SELECT parcel_id, invoice_lines, invoiced_cost, estimated_cost, retained_cost, provenance "
    "FROM retained")
