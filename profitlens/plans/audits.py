"""Audit runs composed of the quality checks: warehouse audit, pre-publication
checklist and the comparison of looser matching rules with the model's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from profitlens.functions.frames import side_by_side
from profitlens.operators import quality
from profitlens.operators.matching import match_invoice_lines, retained_parcel_cost
from profitlens.plans.model import ProfitModel
from profitlens.sources.invoices import profile_invoice_feeds

# Matching without a distance limit: the nearest candidate is always taken.
UNLIMITED_DAYS = 2_000_000_000


def warehouse_audit(model: ProfitModel) -> DataFrame:
    """One audit over all raw inputs as a long (section, item, metric, value) record.

    Sections: feed profiles, key profiles, invoice join coverage and integrity.
    """
    raw = model.raw
    feeds = profile_invoice_feeds(raw.carrier_invoices)
    feed_rows = feeds.select("feed", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast(DoubleType()).alias("value"))
        for c in ("lines", "layouts", "date_parse_share", "cost_parse_share")])).alias("m")
    ).select(F.lit("feeds").alias("section"), F.col("feed").alias("item"), "m.metric", "m.value")
    keys = quality.key_profile(quality.key_subjects(
        raw.customer_orders, raw.order_item_groups, raw.order_items, model.parcels,
        model.invoices))
    key_rows = keys.select("subject", F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast(DoubleType()).alias("value"))
        for c in ("rows", "distinct_keys", "repeated_keys", "surplus_rows")])).alias("m")
    ).select(F.lit("keys").alias("section"), F.col("subject").alias("item"), "m.metric",
             "m.value")
    cov = quality.invoice_join_coverage(model.invoices, model.parcels)
    cov_rows = cov.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast(DoubleType()).alias("value"))
        for c in ("lines", "matched_lines", "line_rate", "keys", "matched_keys", "key_rate")]))
        .alias("m")).select(F.lit("coverage").alias("section"), F.lit("invoices").alias("item"),
                            "m.metric", "m.value")
    integ = quality.integrity_report(model.orders, model.parcels, raw.carrier_invoices).select(
        F.lit("integrity").alias("section"), F.col("check").alias("item"),
        F.lit("count").alias("metric"), F.col("count").cast(DoubleType()).alias("value"))
    return feed_rows.unionByName(key_rows).unionByName(cov_rows).unionByName(integ)


def write_audit(record: DataFrame, path: str) -> None:
    """Write an audit record (a few hundred rows at most) as one JSON file set."""
    record.coalesce(1).write.mode("errorifexists").json(path)


def pre_dashboard_checks(model: ProfitModel) -> DataFrame:
    """Checklist before publishing: grain, fill of the backend profit and item against
    order sales, each with the value, the bound it is held to and whether it holds."""
    raw = model.raw
    g = quality.grain_check(raw.order_items, raw.order_item_groups, model.orders, model.items)
    wide = g.groupBy().pivot("check").agg(F.first("value"))
    fill = raw.customer_orders.agg(
        F.avg(F.col("gross_profit_eur").isNull().cast(DoubleType())).alias("gp_null"))
    j = side_by_side(wide, fill)
    rows = F.array(
        F.struct(F.lit("rows_preserved").alias("check"), F.col("rows_preserved").alias("value"),
                 F.lit(1.0).alias("bound"), (F.col("rows_preserved") == 1).alias("ok")),
        F.struct(F.lit("group_id_repeats").alias("check"), F.col("group_id_repeats").alias("value"),
                 F.lit(0.0).alias("bound"), (F.col("group_id_repeats") == 0).alias("ok")),
        F.struct(F.lit("items_orphan_order_share").alias("check"),
                 F.try_divide(F.col("items_orphan_order"), F.col("units")).alias("value"),
                 F.lit(0.01).alias("bound"),
                 (F.try_divide(F.col("items_orphan_order"), F.col("units")) <= 0.01).alias("ok")),
        F.struct(F.lit("naive_over_control_units").alias("check"),
                 F.try_divide(F.col("naive_units"), F.col("control_units")).alias("value"),
                 F.lit(1.0).alias("bound"),
                 (F.col("naive_units") == F.col("control_units")).alias("ok")),
        F.struct(F.lit("item_over_order_sales").alias("check"),
                 F.try_divide(F.col("item_sales"), F.col("order_sales")).alias("value"),
                 F.lit(0.05).alias("bound"),
                 (F.abs(F.try_divide(F.col("item_sales"), F.col("order_sales")) - 1) <= 0.05)
                 .alias("ok")),
        F.struct(F.lit("backend_profit_null_share").alias("check"), F.col("gp_null").alias("value"),
                 F.lit(0.05).alias("bound"), (F.col("gp_null") <= 0.05).alias("ok")),
    )
    return j.select(F.explode(rows).alias("r")).select("r.*")


def transport_source_audit(model: ProfitModel) -> DataFrame:
    """Cost provenance per parcel under the model's matching against a looser replay
    that always takes the nearest candidate, as (model, loose, parcels) counts."""
    loose_lines = match_invoice_lines(model.invoices, model.dated_parcels, UNLIMITED_DAYS)
    loose = retained_parcel_cost(model.parcels, loose_lines).select(
        "parcel_id", F.col("provenance").alias("loose_provenance"))
    strict = model.retained.select("parcel_id", F.col("provenance").alias("model_provenance"))
    return strict.join(loose, "parcel_id", "inner").groupBy(
        "model_provenance", "loose_provenance").agg(F.count(F.lit(1)).alias("parcels"))
