"""Keep parcels' retained cost current while invoice lines arrive as a stream.

Invoice lines are typed and matched as they arrive against the static parcel
table.  Every micro-batch adds its lines to the parcel cost table: it writes the
new costs of the parcels that it touched as one more layer, named by the batch.
A batch that is replayed after a stop starts from the layers before it and
replaces its own, so no line is lost or counts twice, and a line counts however
late it arrives, since no watermark drops anything.  The table is whole after
every batch: the newest layer that names a parcel holds its cost.

Matching a line needs only its tracking key and date, so the stream joins a
static per-key summary of the candidates (count, smallest id, and one entry per
distinct order date holding the smallest parcel id and its order) and picks the nearest date
with array functions: a stateless stream-static join, no per-line state.  The
summary has one row per key and at most one array entry per distinct date, so
a tracking number shared by many parcels stays a bounded row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from profitlens.operators.matching import (
    NO_DATE_GAP,
    TOLERANCE_DAYS,
    cost_with_provenance,
)
from profitlens.session import cut_lineage
from profitlens.sources.invoices import ingest_invoices
from profitlens.sources.tables import SCHEMAS


COST_SCHEMA = ("parcel_id long, invoice_lines long, invoiced_cost decimal(18,4), "
               "estimated_cost decimal(18,4), retained_cost decimal(18,4), provenance string")


def candidate_summary(parcels_dated: DataFrame) -> DataFrame:
    """Per non-empty tracking key: candidate count, the smallest parcel with its order,
    and one entry per distinct order date holding that date's smallest parcel."""
    first_parcel = F.min(F.struct(F.col("parcel_id").alias("pid"), F.col("order_id").alias("oid")))
    by_date = (parcels_dated.where(F.col("tracking_key") != "")
               .groupBy("tracking_key", "parcel_date")
               .agg(F.count(F.lit(1)).alias("n"), first_parcel.alias("first")))
    return by_date.groupBy("tracking_key").agg(
        F.sum("n").alias("candidates"),
        F.min("first").alias("min_any"),
        F.collect_list(F.when(F.col("parcel_date").isNotNull(), F.struct(
            F.col("parcel_date").alias("pd"), F.col("first.pid").alias("pid"),
            F.col("first.oid").alias("oid")))).alias("groups"),
    )


def match_stream(lines: DataFrame, summary: DataFrame,
                 tolerance_days: int = TOLERANCE_DAYS) -> DataFrame:
    """Match typed invoice lines (batch or streaming) against a candidate summary."""
    live = lines.where(F.col("tracking_key") != "")
    j = live.join(summary, "tracking_key", "left")
    near = F.array_min(F.transform(
        F.coalesce(F.col("groups"), F.array().cast("array<struct<pd:date,pid:bigint,oid:bigint>>")),
        lambda g: F.struct(F.abs(F.datediff(F.col("invoice_date"), g["pd"])).alias("delta"),
                           g["pid"].alias("pid"), g["oid"].alias("oid"))))
    fallback = F.struct(F.lit(NO_DATE_GAP).alias("delta"), F.col("min_any.pid").alias("pid"),
                        F.col("min_any.oid").alias("oid"))
    best = F.when(F.col("invoice_date").isNotNull() & near.isNotNull(), near).otherwise(fallback)
    accepted = F.col("candidates").isNotNull() & (
        (F.col("candidates") == 1) | (best["delta"] <= tolerance_days))
    return j.select(
        "feed", "invoice_no", "invoice_date", "tracking_key", "carrier", "cost",
        F.coalesce(F.col("candidates"), F.lit(0)).alias("candidates"),
        F.when(accepted, best["pid"]).alias("parcel_id"),
        F.when(accepted, best["oid"]).alias("order_id"),
    )


def start_invoice_cost_stream(
    raw_lines: DataFrame,
    parcels_dated: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start adding a stream of raw invoice lines to the parcel cost table at ``table_path``.

    ``parcels_dated`` has the parcels' backend estimate ``shipping_cost_eur``, which stands until a line
    arrives.  The candidate summary is checkpointed once, so micro-batches join a materialised table
    instead of re-aggregating every parcel each time.
    """
    summary = cut_lineage(candidate_summary(parcels_dated))
    parcels_dated.select("parcel_id", *cost_with_provenance(
        F.lit(0).cast("long"), F.lit(None), F.col("shipping_cost_eur"))).write.mode("overwrite").parquet(
        f"{table_path}/batch=-1")

    def add(lines: DataFrame, batch: int) -> None:
        arrived = cut_lineage(lines.where(F.col("parcel_id").isNotNull()).groupBy("parcel_id").agg(
            F.count(F.lit(1)).alias("_lines"), F.sum("cost").alias("_cost")))
        before = current_parcel_costs(lines.sparkSession, table_path, arrived.select("parcel_id"), batch)
        before.join(arrived, "parcel_id").select("parcel_id", *cost_with_provenance(
            F.col("invoice_lines") + F.col("_lines"),
            F.coalesce(F.col("invoiced_cost"), F.lit(0)) + F.col("_cost"),
            F.col("estimated_cost"))).write.mode("overwrite").parquet(f"{table_path}/batch={batch}")

    matched = match_stream(ingest_invoices(raw_lines), summary)
    w = matched.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_invoice_lines_stream(spark: SparkSession, path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw invoice lines as a stream of Parquet files that arrive at ``path``.

    ``path`` names files, folders of part files, or a pattern for either.  A file counts
    however old its date is.
    """
    r = spark.readStream.schema(SCHEMAS["carrier_invoices"]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def current_parcel_costs(spark: SparkSession, table_path: str, parcels: DataFrame | None = None,
                         before_batch: int | None = None) -> DataFrame:
    """The parcel cost table as it stands, or as it stood before a batch; of ``parcels`` alone if given."""
    layers = spark.read.schema(f"{COST_SCHEMA}, batch long").parquet(table_path)
    if before_batch is not None:
        layers = layers.where(F.col("batch") < before_batch)
    if parcels is not None:
        layers = layers.join(parcels, "parcel_id", "left_semi")
    costs = [c for c in layers.columns if c not in ("parcel_id", "batch")]
    return layers.groupBy("parcel_id").agg(F.max_by(F.struct(*costs), "batch").alias("_newest")).select(
        "parcel_id", "_newest.*")
