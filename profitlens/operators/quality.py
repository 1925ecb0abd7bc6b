"""Data-quality audits and reconciliations, each a distributed job returning a DataFrame.

Checks that produce one number each are unioned into (check, value) tables.
Key profiles, duplicate detection and overlaps group on the key first, so a
hot key costs one row per map task, never its whole group in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from profitlens.functions.columns import (
    MONEY,
    parse_decimal_comma,
    parse_iso_date_prefix,
    ratio_or_null,
    strip_ws,
    tracking_key,
    zero_if_null,
)
from profitlens.functions.frames import side_by_side
from profitlens.functions.rules import SINGLE_COUNTRY_CURRENCIES
from profitlens.operators.facts import COST_TERMS
from profitlens.operators.matching import TOLERANCE_DAYS, resolve_probes
from profitlens.operators.stats import exact_medians_wide, exact_percentiles
from profitlens.sources.items import LIVE
from profitlens.sources.orders import UNKNOWN_COUNTRY


def _check_table(spark, pairs: Sequence[tuple[str, DataFrame]], value: str = "count") -> DataFrame:
    """Union one-row, one-column aggregates into a (check, value) table."""
    out = None
    for name, df in pairs:
        row = df.select(F.lit(name).alias("check"), F.col(f"`{df.columns[0]}`").alias(value))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- integrity


def integrity_report(orders: DataFrame, parcels: DataFrame, raw_invoices: DataFrame) -> DataFrame:
    """Counts of referential and completeness defects.

    ``orders`` and ``parcels`` are conformed; ``raw_invoices`` is the raw line table.
    """
    ids = orders.select("order_id")
    with_order = parcels.join(ids.withColumn("_exists", F.lit(True)), "order_id", "left")
    p = with_order.agg(
        F.count_if(F.col("order_id").isNull()).alias("parcel_no_order_id"),
        F.count_if(F.col("tracking_key") == "").alias("parcel_no_tracking"),
        F.count_if(F.col("order_id").isNotNull() & F.col("_exists").isNull()).alias("parcel_orphan"),
        F.count_if(F.coalesce(F.col("shipping_cost_eur"), F.lit(0)) == 0)
        .alias("parcel_cost_null_or_zero"),
    )
    live_no_parcel = orders.where(~F.col("cancelled")).join(
        parcels.where(F.col("order_id").isNotNull()).select("order_id"), "order_id", "left_anti")
    cost = parse_decimal_comma("cost")
    inv = raw_invoices.agg(F.count_if(F.coalesce(cost, F.lit(0)) == 0)
                           .alias("invoice_cost_null_or_zero"))
    o = orders.agg(F.count_if(F.col("country") == UNKNOWN_COUNTRY).alias("order_unknown_country"))
    spark = orders.sparkSession
    return _check_table(spark, [
        ("parcel_no_order_id", p.select("parcel_no_order_id")),
        ("parcel_no_tracking", p.select("parcel_no_tracking")),
        ("parcel_orphan", p.select("parcel_orphan")),
        ("live_order_no_parcel", live_no_parcel.agg(F.count(F.lit(1)))),
        ("order_unknown_country", o),
        ("parcel_cost_null_or_zero", p.select("parcel_cost_null_or_zero")),
        ("invoice_cost_null_or_zero", inv),
    ]).select("check", F.col("count").cast("bigint"))


# ---------------------------------------------------------------- keys and duplicates


NULL_PART = "\0"


def key_profile(subjects: DataFrame, worst: int = 5) -> DataFrame:
    """Uniqueness profile per subject of a long (subject, key) table, where ``NULL_PART`` in a key stands
    for a null and is left out when the key is shown.

    Keys are counted per (subject, key) with map-side combining; the worst
    keys come from a rank-limited window, so each task keeps only its own top
    keys per subject before the shuffle.
    """
    counts = subjects.groupBy("subject", "key").agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("subject").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum(F.col("n") - 1).cast("bigint").alias("surplus_rows"),
    )
    w = Window.partitionBy("subject").orderBy(F.desc("n"), F.asc("key"))
    top = (counts.where(F.col("n") > 1).withColumn("key", F.replace("key", F.lit(NULL_PART), F.lit(""))).withColumn("r", F.row_number().over(w))
           .where(F.col("r") <= worst)
           .groupBy("subject").agg(F.sort_array(F.collect_list(F.struct("r", "key"))).alias("t")))
    return stats.join(top, "subject", "left").select(
        "subject", "rows", "distinct_keys", "repeated_keys", "surplus_rows",
        F.coalesce(F.transform("t", lambda s: s["key"]), F.array().cast("array<string>"))
        .alias("worst"))


def key_subjects(raw_orders: DataFrame, raw_groups: DataFrame, raw_items: DataFrame,
                 parcels: DataFrame, invoices: DataFrame) -> DataFrame:
    """The identifying keys of every table as one (subject, key) text table."""
    inv_no = strip_ws("invoice_no")
    parts = [
        raw_orders.select(F.lit("orders.id").alias("subject"), F.col("id").cast("string").alias("key")),
        raw_groups.select(F.lit("groups.id").alias("subject"), F.col("id").cast("string").alias("key")),
        raw_items.select(F.lit("items.id").alias("subject"), F.col("id").cast("string").alias("key")),
        parcels.select(F.lit("parcels.id").alias("subject"), F.col("parcel_id").cast("string").alias("key")),
        parcels.where(F.col("tracking_key") != "").select(
            F.lit("parcels.tracking").alias("subject"), F.col("tracking_key").alias("key")),
        invoices.where(F.col("tracking_key") != "").select(
            F.lit("invoices.tracking").alias("subject"), F.col("tracking_key").alias("key")),
        invoices.where(F.coalesce(inv_no, F.lit("")) != "").select(
            F.lit("invoices.invoice_no").alias("subject"), inv_no.alias("key")),
        invoices.select(F.lit("invoices.invoice_tracking").alias("subject"),
                        F.concat_ws("|", F.coalesce("invoice_no", F.lit(NULL_PART)),
                                    F.coalesce("tracking_key", F.lit(""))).alias("key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_COLUMNS = ("invoice_no", "invoice_date", "carrier", "weight_kg", "cost", "feed")


def duplicate_conflicts(invoices: DataFrame, cols: Sequence[str] = DUPLICATE_COLUMNS) -> DataFrame:
    """Repeated tracking keys split into identical and divergent, per compared column.

    Null equals null: each column is wrapped in a struct so ``count_distinct``
    counts a null as a value.
    """
    lines = invoices.where(F.col("tracking_key") != "")
    per_key = lines.groupBy("tracking_key").agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.count_distinct(F.struct(c)) > 1).alias(f"d_{c}") for c in cols],
    ).where(F.col("n") > 1)
    any_div = None
    for c in cols:
        any_div = F.col(f"d_{c}") if any_div is None else any_div | F.col(f"d_{c}")
    agg = per_key.agg(
        F.count(F.lit(1)).alias("repeated"),
        *[F.count_if(F.col(f"d_{c}")).alias(f"d_{c}") for c in cols],
        F.count_if(any_div).alias("d_any"),
        F.max("n").alias("max_group"),
    )
    rows = [F.struct(F.lit(c).alias("column"), F.col("repeated").alias("repeated_keys"),
                     F.col(f"d_{c}").alias("divergent_keys"),
                     F.lit(None).cast("bigint").alias("identical_keys"),
                     F.lit(None).cast("bigint").alias("max_group")) for c in cols]
    rows.append(F.struct(F.lit("*").alias("column"), F.col("repeated").alias("repeated_keys"),
                         F.col("d_any").alias("divergent_keys"),
                         (F.col("repeated") - F.col("d_any")).alias("identical_keys"),
                         F.col("max_group").cast("bigint").alias("max_group")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.column", F.coalesce("r.repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.coalesce("r.divergent_keys", F.lit(0)).cast("bigint").alias("divergent_keys"),
        "r.identical_keys", "r.max_group")


def duplicate_invoice_feeds(raw_invoices: DataFrame) -> DataFrame:
    """Feeds delivered more than once with identical content.

    The content of a feed is the multiset of its lines over every column but the
    feed, as raw text.  Each line is hashed with two independent 64-bit hashes;
    a feed's fingerprint is the line count and the exact (decimal) sums of both,
    which does not depend on line order and is combined map-side, so no feed is
    ever gathered in one task.
    """
    content = [c for c in raw_invoices.columns if c != "feed"]
    marked = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in content]
    h1 = F.xxhash64(*marked).cast("decimal(38,0)")
    h2 = F.hash(*marked).cast("decimal(38,0)") * F.lit(4294967296) + F.hash(
        *[F.concat(m, F.lit("#")) for m in marked]).cast("decimal(38,0)")
    valid = parse_decimal_comma("cost").isNotNull() & (tracking_key("tracking") != "")
    per_feed = raw_invoices.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.sum(h1).alias("s1"), F.sum(h2).alias("s2"),
    )
    w = Window.partitionBy("lines", "s1", "s2")
    grouped = per_feed.select(
        "feed", "lines", "valid_lines",
        F.min("feed").over(w).alias("group_first"),
        F.count(F.lit(1)).over(w).alias("group_size"),
    ).where(F.col("group_size") > 1)
    return grouped.select(
        "feed", "group_first", "lines", "valid_lines",
        F.when(F.col("feed") != F.col("group_first"), F.col("valid_lines")).otherwise(F.lit(0))
        .cast("bigint").alias("double_counted"))


def feed_key_overlap(invoices: DataFrame) -> DataFrame:
    """For every unordered pair of feeds: distinct keys on each side and in common.

    Keys are first grouped by the set of feeds that hold them, so the common
    counts come from one row per distinct feed set weighted by its key count;
    pairs are emitted per feed set, never per key, and a set holds at most the
    number of files.  Pairs with nothing in common come from the sorted list of
    feed names, whose size is the number of files, not of lines.
    """
    kf = invoices.where(F.col("tracking_key") != "").select("feed", "tracking_key").distinct()
    keys_per_feed = kf.groupBy("feed").agg(F.count(F.lit(1)).alias("keys"))
    feed_sets = (kf.groupBy("tracking_key").agg(F.sort_array(F.collect_list("feed")).alias("fs"))
                 .where(F.size("fs") > 1)
                 .groupBy("fs").agg(F.count(F.lit(1)).alias("nkeys")))
    common = (feed_sets.select("nkeys", F.explode(_ordered_pairs("fs")).alias("p"))
              .groupBy(F.col("p.feed_a").alias("feed_a"), F.col("p.feed_b").alias("feed_b"))
              .agg(F.sum("nkeys").alias("common")))
    feeds = invoices.select("feed").distinct().agg(F.sort_array(F.collect_list("feed")).alias("f"))
    pairs = feeds.select(F.explode(_ordered_pairs("f")).alias("p")).select("p.feed_a", "p.feed_b")
    ka = keys_per_feed.select(F.col("feed").alias("feed_a"), F.col("keys").alias("keys_a"))
    kb = keys_per_feed.select(F.col("feed").alias("feed_b"), F.col("keys").alias("keys_b"))
    out = pairs.join(ka, "feed_a", "left").join(kb, "feed_b", "left").join(
        common, ["feed_a", "feed_b"], "left")
    return out.select(
        "feed_a", "feed_b",
        F.coalesce("keys_a", F.lit(0)).cast("bigint").alias("keys_a"),
        F.coalesce("keys_b", F.lit(0)).cast("bigint").alias("keys_b"),
        F.coalesce("common", F.lit(0)).cast("bigint").alias("common"),
        ratio_or_null(F.coalesce("common", F.lit(0)), "keys_a").alias("share_a"),
        ratio_or_null(F.coalesce("common", F.lit(0)), "keys_b").alias("share_b"),
    )


def _ordered_pairs(sorted_names: str):
    """(feed_a, feed_b) structs with feed_a < feed_b from a sorted array of distinct names."""
    return F.flatten(F.transform(
        sorted_names, lambda x, i: F.transform(
            F.slice(sorted_names, i + 2, F.size(sorted_names)),
            lambda y: F.struct(x.alias("feed_a"), y.alias("feed_b")))))


def invoice_join_coverage(invoices: DataFrame, parcels: DataFrame, sample: int = 5) -> DataFrame:
    """Share of invoice lines and distinct keys finding a parcel key, with unmatched samples."""
    lines = invoices.where(F.col("tracking_key") != "").select("tracking_key")
    pk = parcels.where(F.col("tracking_key") != "").select("tracking_key").distinct() \
        .withColumn("_hit", F.lit(True))
    per_key = lines.groupBy("tracking_key").agg(F.count(F.lit(1)).alias("n")).join(
        pk, "tracking_key", "left")
    stats = per_key.agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("matched_lines"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_hit").isNotNull()).alias("matched_keys"),
    )
    smallest = (per_key.where(F.col("_hit").isNull()).select("tracking_key")
                .orderBy("tracking_key").limit(sample)
                .agg(F.sort_array(F.collect_list("tracking_key")).alias("unmatched_sample")))
    return side_by_side(stats, smallest).select(
        "lines", "matched_lines", ratio_or_null("matched_lines", "lines").alias("line_rate"),
        "keys", "matched_keys", ratio_or_null("matched_keys", "keys").alias("key_rate"),
        F.coalesce("unmatched_sample", F.array().cast("array<string>")).alias("unmatched_sample"))


def match_ambiguity(dated_parcels: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reused tracking numbers: parcels per key, invoice lines, same-date ties and
    whether each parcel would be chosen for an invoice dated on its own order date."""
    live = dated_parcels.where(F.col("tracking_key") != "")
    reused = live.groupBy("tracking_key").agg(F.count(F.lit(1)).alias("parcels")) \
        .where(F.col("parcels") > 1)
    rp = live.join(reused.select("tracking_key"), "tracking_key", "left_semi")
    same = (rp.where(F.col("parcel_date").isNotNull()).groupBy("tracking_key", "parcel_date")
            .agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
            .groupBy("tracking_key").agg(F.sum("k").cast("bigint").alias("same_date")))
    probes = rp.select("tracking_key", F.col("parcel_date").alias("invoice_date")).distinct()
    chosen = resolve_probes(probes, dated_parcels).select(
        F.col("tracking_key").alias("_k"), F.col("invoice_date").alias("_d"),
        F.col("parcel_id").alias("_chosen"))
    selfm = rp.join(chosen, (F.col("tracking_key") == F.col("_k"))
                    & F.col("parcel_date").eqNullSafe(F.col("_d")), "inner") \
        .where(F.col("_chosen") == F.col("parcel_id")) \
        .groupBy("tracking_key").agg(F.count(F.lit(1)).alias("self_matches"))
    lines = invoices.where(F.col("tracking_key") != "").groupBy("tracking_key").agg(
        F.count(F.lit(1)).alias("invoice_lines"))
    out = reused.join(lines, "tracking_key", "left").join(same, "tracking_key", "left") \
        .join(selfm, "tracking_key", "left")
    return out.select(
        "tracking_key", F.col("parcels").cast("bigint"),
        F.coalesce("invoice_lines", F.lit(0)).cast("bigint").alias("invoice_lines"),
        F.coalesce("same_date", F.lit(0)).cast("bigint").alias("same_date"),
        F.coalesce("self_matches", F.lit(0)).cast("bigint").alias("self_matches"))


# ---------------------------------------------------------------- grain and fill


def grain_check(raw_items: DataFrame, raw_groups: DataFrame, orders: DataFrame,
                enriched: DataFrame) -> DataFrame:
    """Unit ↔ group ↔ order grain checks as (check, value)."""
    spark = orders.sparkSession
    group_rep = raw_groups.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).cast("double"))
    gids = raw_groups.select(F.col("id").alias("item_group_id"), F.col("quantity"))
    orphan_group = raw_items.join(gids.select("item_group_id").distinct(), "item_group_id",
                                  "left_anti").agg(F.count(F.lit(1)).cast("double"))
    orphan_order = raw_items.join(orders.select("order_id"), "order_id", "left_anti").agg(
        F.count(F.lit(1)).cast("double"))
    n_units = raw_items.agg(F.count(F.lit(1)).alias("u"))
    n_enriched = enriched.agg(F.count(F.lit(1)).alias("e"))
    preserved = side_by_side(n_units, n_enriched).select(
        F.when(F.col("u") == F.col("e"), 1.0).otherwise(0.0))
    naive = enriched.agg(F.coalesce(F.sum(zero_if_null("quantity")), F.lit(0)).cast("double"))
    per_group = raw_items.groupBy("item_group_id").agg(F.count(F.lit(1)).alias("n"))
    control = gids.join(per_group, "item_group_id", "inner").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double"))
    item_sales = enriched.where(F.col("status") == LIVE).agg(
        F.coalesce(F.sum("customer_price_per_item_eur"), F.lit(0)).cast("double"))
    order_sales = orders.where(~F.col("cancelled")).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double"))
    return _check_table(spark, [
        ("group_id_repeats", group_rep),
        ("items_orphan_group", orphan_group),
        ("items_orphan_order", orphan_order),
        ("rows_preserved", preserved),
        ("units", n_units.select(F.col("u").cast("double"))),
        ("naive_units", naive),
        ("control_units", control),
        ("item_sales", item_sales),
        ("order_sales", order_sales),
    ], value="value").select("check", F.col("value").cast("double"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("decimal", "double", "float") and f.name != "id"]


def fill_profile(df: DataFrame, cols: Sequence[str], by: str = "channel") -> DataFrame:
    """Per group and column: null, zero, negative and positive shares and the sum.

    One aggregate computes every count for every column; an unpivot then turns
    it into one row per (group, column).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__null"), F.count_if(x == 0).alias(f"{c}__zero"),
                 F.count_if(x < 0).alias(f"{c}__neg"), F.count_if(x > 0).alias(f"{c}__pos"),
                 F.sum(x.cast(DoubleType())).alias(f"{c}__sum")]
    g = df.groupBy(by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("nul"),
                     F.col(f"{c}__zero").alias("zer"), F.col(f"{c}__neg").alias("neg"),
                     F.col(f"{c}__pos").alias("pos"), F.col(f"{c}__sum").alias("total"))
            for c in cols]
    long = g.select(by, "_rows", F.explode(F.array(*rows)).alias("r"))
    return long.select(
        by, F.col("r.column").alias("column"), F.col("_rows").alias("rows"),
        (F.col("r.nul") / F.col("_rows")).alias("null_share"),
        (F.col("r.zer") / F.col("_rows")).alias("zero_share"),
        (F.col("r.neg") / F.col("_rows")).alias("negative_share"),
        (F.col("r.pos") / F.col("_rows")).alias("positive_share"),
        F.coalesce(F.col("r.total"), F.lit(0.0)).alias("total"),
    )


def zero_sales_missingness(raw_orders: DataFrame, top: int = 25) -> DataFrame:
    """Rate of orders without EUR sales per value of five dimensions, largest groups first.

    Values are taken as exported (``raw_orders``); the year comes from the order date.
    """
    null = F.lit("(null)")
    shape = F.regexp_replace(F.regexp_replace(F.col("origin_order_id"), "[0-9]", "9"),
                             "[A-Za-z]", "A")
    flag = F.col("order_amount_eur").isNull() | (F.col("order_amount_eur") == 0)
    dims = {
        "state": F.coalesce(F.col("state"), null),
        "source": F.coalesce(F.col("source"), null),
        "currency": F.coalesce(F.col("currency"), null),
        "year": F.coalesce(F.year(parse_iso_date_prefix("origin_created")).cast("string"), null),
        "id_shape": F.coalesce(shape, null),
    }
    long = raw_orders.select(flag.alias("z"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("dimension"), v.alias("value")) for k, v in dims.items()
    ])).alias("d")).select("d.dimension", "d.value", "z")
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("orders"),
                                               F.count_if("z").alias("zero_orders"))
    w = Window.partitionBy("dimension").orderBy(F.desc("orders"), F.asc("value"))
    return g.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top).select(
        "dimension", "value", "orders", "zero_orders",
        (F.col("zero_orders") / F.col("orders")).alias("zero_rate"))


def country_recovery(orders_full: DataFrame) -> DataFrame:
    """For orders without a country, per source and in total: counts, cancelled and hints."""
    o = orders_full.where(F.col("country") == UNKNOWN_COUNTRY)
    id_hint = F.coalesce(F.col("origin_order_id").rlike("-[A-Z]{2}-"), F.lit(False))
    cur_hint = F.coalesce(F.upper(strip_ws("currency")).isin(*SINGLE_COUNTRY_CURRENCIES),
                          F.lit(False))
    src_hint = F.col("source").rlike("_[A-Z]{2}$")
    g = o.rollup("source").agg(
        F.grouping("source").alias("_g"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(id_hint).alias("id_hint"),
        F.count_if(cur_hint).alias("currency_hint"),
        F.count_if(src_hint).alias("source_hint"),
        F.count_if(id_hint | cur_hint | src_hint).alias("any_hint"),
    )
    return g.select(F.when(F.col("_g") == 0, F.col("source")).alias("source"),
                    "orders", "cancelled", "id_hint", "currency_hint", "source_hint", "any_hint")


# ---------------------------------------------------------------- reconciliations

# Order-level cost copies and the child lines they should equal: (pair, order column,
# child table, child column).
RECONCILE_PAIRS = (
    ("shipping", "total_shipping_cost_to_delivery_country_eur", "parcels", "shipping_cost_eur"),
    ("duties", "duties_and_taxes_eur", "parcels", "duties_taxes_eur"),
    ("supplies", "total_shipping_supplies_eur", "parcels", "shipping_supply_cost_eur"),
    ("returns", "returns_and_refunds_eur", "items", "returns_and_refunds_cost_eur"),
    ("generic", "total_generic_costs_eur", "items", "generic_costs_eur"),
    ("goods", "product_cost_eur", "items", "product_cost_eur"),
    ("inbound", "inbound_transportation_cost_eur", "items", "freight_in_cost_eur"),
)


def _child_sums(df: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.sum(c).alias(f"{prefix}{c}"), F.count(c).alias(f"{prefix}{c}__n")]
    return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)


def reconcile_pairs(raw_orders: DataFrame, raw_items: DataFrame, raw_parcels: DataFrame,
                    pairs=RECONCILE_PAIRS) -> DataFrame:
    """Long (pair, a, b) table: order column against the sum of its child lines,
    where the order value exists and at least one child value exists."""
    pcols = sorted({p[3] for p in pairs if p[2] == "parcels"})
    icols = sorted({p[3] for p in pairs if p[2] == "items"})
    j = (raw_orders.select(F.col("id").alias("order_id"), *{p[1] for p in pairs})
         .join(_child_sums(raw_parcels, pcols, "p_"), "order_id", "left")
         .join(_child_sums(raw_items, icols, "i_"), "order_id", "left"))
    rows = []
    for name, a, table, b in pairs:
        pre = "p_" if table == "parcels" else "i_"
        rows.append(F.struct(
            F.lit(name).alias("pair"), F.col(a).cast(DoubleType()).alias("a"),
            F.col(f"{pre}{b}").cast(DoubleType()).alias("b"),
            (F.col(a).isNotNull() & (F.coalesce(F.col(f"{pre}{b}__n"), F.lit(0)) > 0)).alias("ok")))
    return j.select(F.explode(F.array(*rows)).alias("r")).where("r.ok").select(
        "r.pair", "r.a", "r.b")


def reconcile(long: DataFrame, by: str = "pair") -> DataFrame:
    """Gap statistics of a long (group, a, b) table of amounts with four decimals; medians are exact."""
    gap = F.round(F.col("a") - F.col("b"), 4)  # without the error of the subtraction
    g = long.withColumn("gap", gap).withColumn("abs_gap", F.abs(gap))
    stats = g.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"),
        F.avg("gap").alias("mean_gap"), F.avg("abs_gap").alias("mean_abs"),
        F.max("abs_gap").alias("max_abs"),
        F.avg((F.col("abs_gap") < 0.01).cast("double")).alias("under_cent"),
        F.avg((F.col("abs_gap") < 1).cast("double")).alias("under_one"),
        F.avg((F.col("abs_gap") > 1).cast("double")).alias("over_one"),
        F.avg((F.col("abs_gap") > 0.01 * F.abs("a")).cast("double")).alias("over_1pct"),
        F.avg((F.col("abs_gap") > 0.05 * F.abs("b")).cast("double")).alias("over_5pct"),
        F.try_divide(F.covar_samp("a", "b"),
                     F.stddev_samp("a") * F.stddev_samp("b")).alias("corr"),
    )
    med_gap = exact_percentiles(g, [by], "gap", [0.5]).select(by, F.col("value").alias("median_gap"))
    med_abs = exact_percentiles(g, [by], "abs_gap", [0.5]).select(
        by, F.col("value").alias("median_abs"))
    out = stats.join(med_gap, by, "left").join(med_abs, by, "left")
    corr = F.when(F.isnan("corr"), None).otherwise(F.col("corr"))
    return out.select(by, "n", "sum_a", "sum_b", "mean_gap", "median_gap", "mean_abs",
                      "median_abs", "max_abs", "under_cent", "under_one", "over_one",
                      "over_1pct", "over_5pct", corr.alias("corr"))


FORMULA_TERMS = {
    "sales": ("order_amount_eur", 1),
    "shipping_revenue": ("shipping_fee_eur", 1),
    "goods": ("product_cost_eur", -1),
    "inbound": ("inbound_transportation_cost_eur", -1),
    "outbound": ("total_shipping_cost_to_delivery_country_eur", -1),
    "duties": ("duties_and_taxes_eur", -1),
    "commissions": ("marketplace_fees_eur", -1),
    "supplies": ("total_shipping_supplies_eur", -1),
}
EXTRA_TERMS = {"returns": ("returns_and_refunds_eur", -1), "generic": ("total_generic_costs_eur", -1)}


def formula_variants(orders_full: DataFrame, pnl: DataFrame) -> DataFrame:
    """Score P&L formulas against the backend's gross and contribution profit.

    Variants: the base order-level formula, the base without each term, the base
    plus returns, generic costs or both, and the model's own ten-term profit.  The
    residual row checks whether base − contribution profit equals shipping
    revenue + returns + generic costs.  Per (variant, target): orders compared,
    mean signed and absolute gap, shares within one cent and one euro.
    """
    o = orders_full.join(pnl.select("order_id", F.col("gross_profit").alias("model_profit")),
                         "order_id", "left")

    def term(col, sign):
        return zero_if_null(col).cast(DoubleType()) * sign

    base = None
    for col, sign in FORMULA_TERMS.values():
        base = term(col, sign) if base is None else base + term(col, sign)
    variants = {"base": base, "model": F.col("model_profit").cast(DoubleType())}
    for name, (col, sign) in FORMULA_TERMS.items():
        variants[f"without_{name}"] = base - term(col, sign)
    variants["plus_returns"] = base + term(*EXTRA_TERMS["returns"])
    variants["plus_generic"] = base + term(*EXTRA_TERMS["generic"])
    variants["plus_returns_and_generic"] = (base + term(*EXTRA_TERMS["returns"])
                                            + term(*EXTRA_TERMS["generic"]))
    targets = {"gross_profit_eur": F.col("gross_profit_eur").cast(DoubleType()),
               "contribution_profit_eur": F.col("contribution_profit_eur").cast(DoubleType())}
    rows = []
    for vname, v in variants.items():
        for tname, t in targets.items():
            rows.append(F.struct(F.lit(vname).alias("variant"), F.lit(tname).alias("target"),
                                 (v - t).alias("gap")))
    explained = (term("shipping_fee_eur", 1) - term(*EXTRA_TERMS["returns"])
                 - term(*EXTRA_TERMS["generic"]))
    rows.append(F.struct(F.lit("residual_vs_shipping_returns_generic").alias("variant"),
                         F.lit("contribution_profit_eur").alias("target"),
                         ((base - targets["contribution_profit_eur"]) - explained).alias("gap")))
    long = o.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(
        F.col("gap").isNotNull())
    return long.groupBy("variant", "target").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("gap").alias("mean_gap"),
        F.avg(F.abs("gap")).alias("mean_abs_gap"),
        F.avg((F.abs("gap") < 0.01).cast("double")).alias("within_cent"),
        F.avg((F.abs("gap") <= 1).cast("double")).alias("within_one"),
    )


def backend_profit_residuals(raw_orders: DataFrame) -> DataFrame:
    """Score P&L formulas against the backend's profits, with sales derived from the backend's own margin.

    The backend's sales are its gross profit over its gross margin, whatever the order says.  Orders need
    both, the margin finite and not 0.  One row per target (gross or contribution profit) and formula, with
    statistics of formula minus target; medians are exact.
    """
    margin, gross = F.col("gross_margin"), F.col("gross_profit_eur").cast(DoubleType())
    o = raw_orders.where(gross.isNotNull() & (margin != 0) & ~F.isnan(margin) & (F.abs(margin) < float("inf")))
    sales = gross / margin
    goods, returns, generic, shipping = (zero_if_null(c).cast(DoubleType()) for c in (
        "product_cost_eur", "returns_and_refunds_eur", "total_generic_costs_eur", "shipping_fee_eur"))
    full = sales
    for name, (column, sign) in FORMULA_TERMS.items():
        if name != "sales":
            full += zero_if_null(column).cast(DoubleType()) * sign
    contribution = F.col("contribution_profit_eur").cast(DoubleType())
    formulas = [
        ("gross", gross, {"full": full, "goods_only": sales - goods}),
        ("contribution", contribution, {
            "full": full, "less_returns": full - returns, "less_generic": full - generic,
            "less_both": full - returns - generic, "residual": full - returns - generic - shipping}),
    ]
    gaps = o.select(F.inline(F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit(name).alias("formula"), profit.alias("profit"),
                 F.round(value - profit, 6).alias("gap"))
        for target, profit, own in formulas for name, value in own.items()]))).where(
        "profit is not null").withColumn("abs", F.abs("gap"))
    keys = ["target", "formula"]
    stats = gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("gap").alias("mean_gap"), F.avg("abs").alias("mean_abs"),
        F.max("abs").alias("max_abs"), *[F.avg(test.cast(DoubleType())).alias(name) for name, test in {
            "over_one": F.col("abs") > 1, "under_cent": F.col("abs") < 0.01,
            "over_5pct": (F.col("profit") != 0) & (F.col("abs") > 0.05 * F.abs("profit"))}.items()])
    return stats.join(exact_medians_wide(gaps, keys, ["gap", "abs"]), keys).select(
        *keys, "orders", "mean_gap", "median_gap", "mean_abs", "median_abs", "max_abs", "over_one", "over_5pct",
        "under_cent")


def cost_source_by_carrier(parcels: DataFrame, lines: DataFrame, dated_parcels: DataFrame) -> DataFrame:
    """Per carrier and in total, where parcel costs come from when an invoice line always takes its nearest
    parcel, however far in time; ``model_invoiced`` counts parcels within the model's tolerance.

    A line's parcel depends on its tracking key and date alone, so each such pair is decided once, and both
    rules are read from that decision.
    """
    probes = lines.where("tracking_key <> ''").select("tracking_key", "invoice_date").distinct()
    near = (F.col("candidates") == 1) | (F.col("best_delta") <= TOLERANCE_DAYS)
    taken = resolve_probes(probes, dated_parcels, tolerance_days=2_000_000_000).where(
        "parcel_id is not null").groupBy("parcel_id").agg(F.bool_or(near).alias("_near"))
    p = parcels.join(taken, "parcel_id", "left")
    invoiced = F.col("_near").isNotNull()
    estimate = F.coalesce(F.col("shipping_cost_eur") != 0, F.lit(False))
    g = p.rollup("carrier").agg(
        F.grouping("carrier").alias("_g"), F.count(F.lit(1)).alias("parcels"), F.count_if(invoiced).alias("invoiced"),
        F.count_if(~invoiced & estimate).alias("estimated"), F.count_if(~invoiced & ~estimate).alias("unavailable"),
        F.count_if(F.col("_near")).alias("model_invoiced"),
        F.count_distinct(F.when(estimate, F.col("order_id"))).alias("orders_before"),
        F.count_distinct(F.when(invoiced, F.col("order_id"))).alias("orders_after"))
    return g.drop("_g")


def repeated_invoice_keys(lines: DataFrame) -> DataFrame:
    """Every pair of invoice number and tracking key that more than one invoice line has.

    ``key_text`` writes a null as the bare word and all else in quotes, so that a missing invoice number
    can be told from an empty one.
    """
    def written(c: str):
        quoted = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(quoted, F.lit("null"))

    g = lines.groupBy("invoice_no", "tracking_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("feed").alias("feeds"), F.sum("cost").cast(MONEY).alias("cost"))
    return g.where("lines > 1").select(
        F.concat_ws("|", written("invoice_no"), written("tracking_key")).alias("key_text"), *g.columns)


def implied_sales(raw_orders: DataFrame, raw_groups: DataFrame) -> DataFrame:
    """Four independent estimates of order sales and how well they agree."""
    per = raw_groups.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("customer_price_per_item_eur") * F.col("quantity")).alias("price_qty"),
        F.sum(F.col("list_price_eur") * F.col("quantity")).alias("list_qty"),
    )
    o = raw_orders.select(F.col("id").alias("order_id"), "order_amount_eur", "gross_profit_eur",
                          "gross_margin", "product_cost_eur").join(per, "order_id", "left")
    est = {
        "price_qty": F.col("price_qty").cast(DoubleType()),
        "list_qty": F.col("list_qty").cast(DoubleType()),
        "profit_margin": F.when(F.col("gross_margin") != 0,
                                F.try_divide(F.col("gross_profit_eur").cast(DoubleType()),
                                             F.col("gross_margin"))),
        "profit_goods": (F.col("gross_profit_eur") + F.col("product_cost_eur")).cast(DoubleType()),
    }
    amt = F.col("order_amount_eur").cast(DoubleType())
    long = o.select(amt.alias("amt"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("estimator"), v.alias("e")) for k, v in est.items()])).alias("x")
    ).select("amt", "x.estimator", "x.e")
    zero_sales = F.col("amt").isNull() | (F.col("amt") == 0)
    return long.groupBy("estimator").agg(
        F.count("e").alias("with_estimate"),
        F.count_if(F.col("e").isNotNull() & (F.col("amt") != 0)
                   & (F.abs(F.col("e") - F.col("amt")) <= 0.01)).alias("agree"),
        F.coalesce(F.sum("e"), F.lit(0.0)).alias("total"),
        F.count_if(zero_sales & (F.col("e") > 0)).alias("zero_sales_orders"),
        F.coalesce(F.sum(F.when(zero_sales & (F.col("e") > 0), F.col("e"))), F.lit(0.0))
        .alias("recovered"),
    )


def implied_sales_by_group_type(raw_groups: DataFrame) -> DataFrame:
    """Per item group type: groups, orders, and the totals of unit price × quantity and
    list price × quantity (null products skipped), the group-level sales estimates."""
    return raw_groups.groupBy("group_type").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.col("customer_price_per_item_eur") * F.col("quantity")), F.lit(0))
        .cast(DoubleType()).alias("price_qty"),
        F.coalesce(F.sum(F.col("list_price_eur") * F.col("quantity")), F.lit(0))
        .cast(DoubleType()).alias("list_qty"),
    )


def cancellation_transport_impact(retained: DataFrame, orders: DataFrame) -> DataFrame:
    """Parcels and retained cost on cancelled orders, and match rates with and without them."""
    j = retained.join(orders.select("order_id", "cancelled"), "order_id", "inner")
    inv = F.col("provenance") == "invoiced"
    g = j.agg(
        F.count_if("cancelled").alias("parcels_cancelled"),
        F.coalesce(F.sum(F.when(F.col("cancelled"), F.col("retained_cost"))), F.lit(0))
        .cast(MONEY).alias("retained_cancelled"),
        F.count_if(F.col("cancelled") & inv).alias("invoiced_cancelled"),
        F.count_if(inv).alias("_inv"), F.count(F.lit(1)).alias("_all"),
        F.count_if(~F.col("cancelled") & inv).alias("_inv_live"),
        F.count_if(~F.col("cancelled")).alias("_live"),
    )
    return g.select("parcels_cancelled", "retained_cancelled", "invoiced_cancelled",
                    ratio_or_null("_inv", "_all").alias("match_rate_all"),
                    ratio_or_null("_inv_live", "_live").alias("match_rate_live"))


def cost_basis_impact(pnl: DataFrame) -> DataFrame:
    """Outbound, profit, losing orders and losses under the retained cost and under
    the backend estimate."""
    est_profit = F.col("gross_profit") + F.col("outbound") - F.col("shipping_estimate")
    rows = F.array(
        F.struct(F.lit("retained").alias("basis"), F.col("outbound").alias("outbound"),
                 F.col("gross_profit").alias("gross_profit")),
        F.struct(F.lit("estimate").alias("basis"), F.col("shipping_estimate").alias("outbound"),
                 est_profit.cast(MONEY).alias("gross_profit")),
    )
    long = pnl.select(F.explode(rows).alias("r")).select("r.*")
    return long.groupBy("basis").agg(
        F.coalesce(F.sum("outbound"), F.lit(0)).cast(MONEY).alias("outbound"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gross_profit"),
        F.count_if(F.col("gross_profit") < 0).alias("losing_orders"),
        F.coalesce(F.sum(F.when(F.col("gross_profit") < 0, F.col("gross_profit"))), F.lit(0))
        .cast(MONEY).alias("losses"),
    )


def loss_tie_out(pnl: DataFrame, tipping: DataFrame, summary: DataFrame) -> DataFrame:
    """Tie-out checks: profit against line totals, losses and losing orders by cause
    against the loss summary.  Money within one cent, counts exact."""
    lines = F.col("revenue")
    for c in COST_TERMS:
        lines = lines - F.col(c)
    a = pnl.agg(F.sum("gross_profit").cast(DoubleType()).alias("actual"),
                F.sum(lines).cast(DoubleType()).alias("expected")).withColumn(
        "check", F.lit("profit_vs_lines")).withColumn("money", F.lit(True))
    t = tipping.agg(F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(DoubleType()).alias("l"),
                    F.count(F.lit(1)).cast(DoubleType()).alias("c"))
    s = summary.where(F.col("channel").isNull()).select(
        F.col("total_loss").cast(DoubleType()).alias("tl"),
        F.col("losing_orders").cast(DoubleType()).alias("lo"))
    # The summary has exactly one all-channel row; fold it to a one-row aggregate.
    ts = side_by_side(t, s.agg(F.first("tl").alias("tl"), F.first("lo").alias("lo")))
    b = ts.select(F.col("l").alias("actual"), F.col("tl").alias("expected"),
                  F.lit("losses_by_cause").alias("check"), F.lit(True).alias("money"))
    c = ts.select(F.col("c").alias("actual"), F.col("lo").alias("expected"),
                  F.lit("losing_orders_by_cause").alias("check"), F.lit(False).alias("money"))
    rows = a.unionByName(b).unionByName(c)
    diff = F.col("actual") - F.col("expected")
    return rows.select("check", "actual", "expected", diff.alias("diff"),
                       F.when(F.col("money"), F.abs(diff) <= 0.01 + 1e-9).otherwise(diff == 0)
                       .alias("ok"))


def cancellation_audit(items: DataFrame, orders_full: DataFrame) -> DataFrame:
    """Parcels holding cancelled and live units; cancelled orders charged both goods
    and refunds, with the exact median refund ratio."""
    mixed = (items.where(F.col("package_id").isNotNull()).groupBy("package_id")
             .agg(F.bool_or(F.col("status") != LIVE).alias("c"),
                  F.bool_or(F.col("status") == LIVE).alias("l"))
             .agg(F.count_if(F.col("c") & F.col("l")).alias("mixed_parcels")))
    charged = orders_full.where(F.col("cancelled") & (F.col("product_cost_eur") > 0)
                                & (F.col("returns_and_refunds_eur") > 0)).select(
        (F.col("returns_and_refunds_eur").cast(DoubleType())
         / F.col("product_cost_eur").cast(DoubleType())).alias("ratio"))
    n = charged.agg(F.count(F.lit(1)).alias("cancelled_charged"))
    med = exact_percentiles(charged, [], "ratio", [0.5]).select(
        F.col("value").alias("median_ratio"))
    med_rows = med.collect()
    med_value = med_rows[0]["median_ratio"] if med_rows else None
    return side_by_side(mixed, n).select(
        F.col("mixed_parcels").cast("bigint"), F.col("cancelled_charged").cast("bigint"),
        F.lit(med_value).cast(DoubleType()).alias("median_ratio"))


def _reference_sql():
    from profitlens.functions.sqltext import channel_sql, ratio, tracking_key_sql, trimmed
    from profitlens.operators.facts import pnl_sql
    from profitlens.sources.invoices import INVOICE_LINES_SQL
    from profitlens.sources.tables import SCHEMAS
    q = {}
    cost_sql = ("TRY_CAST(replace(replace(replace(replace(cost, ' ', ''), chr(160), ''), chr(8239), ''),"
                " ',', '.') AS DECIMAL(18,4))")
    q["integrity_report"] = pnl_sql(f"""
, t AS (
  SELECT 'parcel_no_order_id' AS "check", (SELECT count(*) FROM parcels_c WHERE order_id IS NULL) AS n
  UNION ALL SELECT 'parcel_no_tracking', (SELECT count(*) FROM parcels_c WHERE tracking_key = '')
  UNION ALL SELECT 'parcel_orphan', (SELECT count(*) FROM parcels_c p WHERE p.order_id IS NOT NULL
                                     AND NOT EXISTS (SELECT 1 FROM orders_c o WHERE o.order_id = p.order_id))
  UNION ALL SELECT 'live_order_no_parcel', (SELECT count(*) FROM orders_c o WHERE NOT o.cancelled
                  AND NOT EXISTS (SELECT 1 FROM parcels_c p WHERE p.order_id = o.order_id))
  UNION ALL SELECT 'order_unknown_country', (SELECT count(*) FROM orders_c WHERE country = '??')
  UNION ALL SELECT 'parcel_cost_null_or_zero',
                   (SELECT count(*) FROM parcels_c WHERE coalesce(shipping_cost_eur, 0) = 0)
  UNION ALL SELECT 'invoice_cost_null_or_zero',
                   (SELECT count(*) FROM carrier_invoices WHERE coalesce({cost_sql}, 0) = 0))
SELECT "check", CAST(n AS BIGINT) AS count FROM t""")
    full = ("gross_profit_eur / gross_margin + CAST(coalesce(shipping_fee_eur, 0) - coalesce(product_cost_eur, 0)"
            " - coalesce(inbound_transportation_cost_eur, 0)"
            " - coalesce(total_shipping_cost_to_delivery_country_eur, 0) - coalesce(duties_and_taxes_eur, 0)"
            " - coalesce(marketplace_fees_eur, 0) - coalesce(total_shipping_supplies_eur, 0) AS DOUBLE)")
    q["backend_profit_residuals"] = f"""
WITH o AS (SELECT *, {full} AS f, CAST(coalesce(returns_and_refunds_eur, 0) AS DOUBLE) AS r,
                  CAST(coalesce(total_generic_costs_eur, 0) AS DOUBLE) AS g,
                  CAST(gross_profit_eur AS DOUBLE) AS gp, CAST(contribution_profit_eur AS DOUBLE) AS cp
           FROM customer_orders WHERE gross_profit_eur IS NOT NULL AND gross_margin <> 0 AND isfinite(gross_margin)),
x AS (SELECT 'gross' AS target, 'full' AS formula, gp AS t, f AS v FROM o
      UNION ALL SELECT 'gross', 'goods_only', gp, gp / gross_margin - coalesce(product_cost_eur, 0) FROM o
      UNION ALL SELECT 'contribution', 'full', cp, f FROM o
      UNION ALL SELECT 'contribution', 'less_returns', cp, f - r FROM o
      UNION ALL SELECT 'contribution', 'less_generic', cp, f - g FROM o
      UNION ALL SELECT 'contribution', 'less_both', cp, f - r - g FROM o
      UNION ALL SELECT 'contribution', 'residual', cp, f - r - g - coalesce(shipping_fee_eur, 0) FROM o),
y AS (SELECT *, round(v - t, 6) AS gap FROM x WHERE t IS NOT NULL)
SELECT target, formula, count(*) AS orders, avg(gap) AS mean_gap, median(gap) AS median_gap,
       avg(abs(gap)) AS mean_abs, median(abs(gap)) AS median_abs, max(abs(gap)) AS max_abs,
       avg(CAST(abs(gap) > 1 AS INTEGER)) AS over_one,
       avg(CAST(t <> 0 AND abs(gap) > 0.05 * abs(t) AS INTEGER)) AS over_5pct,
       avg(CAST(abs(gap) < 0.01 AS INTEGER)) AS under_cent
FROM y GROUP BY target, formula"""
    q["cost_source_by_carrier"] = pnl_sql("""
, loose AS (SELECT DISTINCT parcel_id FROM ranked WHERE rn = 1),
  x AS (SELECT r.*, l.parcel_id IS NOT NULL AS inv, coalesce(r.shipping_cost_eur <> 0, false) AS est
        FROM retained r LEFT JOIN loose l ON l.parcel_id = r.parcel_id)
SELECT carrier, count(*) AS parcels, count(*) FILTER (WHERE inv) AS invoiced,
       count(*) FILTER (WHERE NOT inv AND est) AS estimated, count(*) FILTER (WHERE NOT inv AND NOT est) AS unavailable,
       count(*) FILTER (WHERE provenance = 'invoiced') AS model_invoiced,
       count(DISTINCT order_id) FILTER (WHERE est) AS orders_before,
       count(DISTINCT order_id) FILTER (WHERE inv) AS orders_after
FROM x GROUP BY ROLLUP (carrier)""")
    q["key_profile_null_text"] = pnl_sql("""
, k AS (SELECT invoice_no, tracking_key, count(*) AS lines, count(DISTINCT feed) AS feeds,
               CAST(sum(cost) AS DECIMAL(18,4)) AS cost FROM lines_c GROUP BY invoice_no, tracking_key)
SELECT coalesce('"' || replace(invoice_no, '"', '""') || '"', 'null') || '|'
         || coalesce('"' || replace(tracking_key, '"', '""') || '"', 'null') AS key_text, *
FROM k WHERE lines > 1""")
    inv_no = trimmed("invoice_no")
    q["key_profile"] = pnl_sql(f"""
, subj AS (
  SELECT 'orders.id' AS subject, CAST(id AS VARCHAR) AS key FROM customer_orders
  UNION ALL SELECT 'groups.id', CAST(id AS VARCHAR) FROM order_item_groups
  UNION ALL SELECT 'items.id', CAST(id AS VARCHAR) FROM order_items
  UNION ALL SELECT 'parcels.id', CAST(parcel_id AS VARCHAR) FROM parcels_c
  UNION ALL SELECT 'parcels.tracking', tracking_key FROM parcels_c WHERE tracking_key <> ''
  UNION ALL SELECT 'invoices.tracking', tracking_key FROM lines_c WHERE tracking_key <> ''
  UNION ALL SELECT 'invoices.invoice_no', {inv_no} FROM lines_c WHERE coalesce({inv_no}, '') <> ''
  UNION ALL SELECT 'invoices.invoice_tracking',
                   coalesce(invoice_no, '<null>') || '|' || coalesce(tracking_key, '') FROM lines_c),
  counts AS (SELECT subject, replace(key, '<null>', '') AS key, count(*) AS n FROM subj GROUP BY subject, subj.key),
  worst AS (SELECT subject, list(key ORDER BY n DESC, key) FILTER (WHERE rn <= 5) AS w
            FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY n DESC, key) AS rn
                  FROM counts WHERE n > 1) GROUP BY subject)
SELECT c.subject, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, CAST(sum(n - 1) AS BIGINT) AS surplus_rows,
       coalesce(any_value(w.w), CAST([] AS VARCHAR[])) AS worst
FROM counts c LEFT JOIN worst w ON w.subject = c.subject GROUP BY c.subject""")
    cols = DUPLICATE_COLUMNS
    q["duplicate_conflicts"] = pnl_sql(f"""
, pk AS (SELECT tracking_key, count(*) AS n,
                {', '.join(f'count(DISTINCT {{"v": {c}}}) > 1 AS d_{c}' for c in cols)}
         FROM lines_c WHERE tracking_key <> '' GROUP BY tracking_key HAVING count(*) > 1)
{' UNION ALL '.join(f"SELECT '{c}' AS " + '"column"' + f", count(*) AS repeated_keys, count(*) FILTER (WHERE d_{c}) AS divergent_keys, CAST(NULL AS BIGINT) AS identical_keys, CAST(NULL AS BIGINT) AS max_group FROM pk" for c in cols)}
UNION ALL
SELECT '*', count(*), count(*) FILTER (WHERE {' OR '.join(f'd_{c}' for c in cols)}),
       count(*) FILTER (WHERE NOT ({' OR '.join(f'd_{c}' for c in cols)})), CAST(max(n) AS BIGINT)
FROM pk""")
    content = [f.name for f in SCHEMAS["carrier_invoices"].fields if f.name != "feed"]
    q["duplicate_invoice_feeds"] = f"""
WITH fc AS (
  SELECT feed, list(struct_pack({', '.join(f'{c} := {c}' for c in content)})
                    ORDER BY {', '.join(f'{c} NULLS FIRST' for c in content)}) AS content,
         count(*) AS lines,
         count(*) FILTER (WHERE {cost_sql} IS NOT NULL
                          AND {tracking_key_sql('tracking')} <> '') AS valid_lines
  FROM carrier_invoices GROUP BY feed),
  g AS (SELECT *, min(feed) OVER (PARTITION BY content) AS group_first,
               count(*) OVER (PARTITION BY content) AS group_size FROM fc)
SELECT feed, group_first, lines, valid_lines,
       CAST(CASE WHEN feed <> group_first THEN valid_lines ELSE 0 END AS BIGINT) AS double_counted
FROM g WHERE group_size > 1"""
    q["feed_key_overlap"] = pnl_sql(f"""
, kf AS (SELECT DISTINCT feed, tracking_key FROM lines_c WHERE tracking_key <> ''),
  feeds AS (SELECT DISTINCT feed FROM carrier_invoices),
  kpf AS (SELECT feed, count(*) AS k FROM kf GROUP BY feed),
  common AS (SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS c FROM kf a
             JOIN kf b ON a.tracking_key = b.tracking_key AND a.feed < b.feed GROUP BY 1, 2)
SELECT fa.feed AS feed_a, fb.feed AS feed_b, coalesce(ka.k, 0) AS keys_a, coalesce(kb.k, 0) AS keys_b,
       coalesce(c.c, 0) AS common, {ratio('coalesce(c.c, 0)', 'ka.k')} AS share_a,
       {ratio('coalesce(c.c, 0)', 'kb.k')} AS share_b
FROM feeds fa JOIN feeds fb ON fa.feed < fb.feed
LEFT JOIN kpf ka ON ka.feed = fa.feed LEFT JOIN kpf kb ON kb.feed = fb.feed
LEFT JOIN common c ON c.feed_a = fa.feed AND c.feed_b = fb.feed""")
    q["invoice_join_coverage"] = pnl_sql(f"""
, l AS (SELECT tracking_key FROM lines_c WHERE tracking_key <> ''),
  pk AS (SELECT DISTINCT tracking_key FROM parcels_c WHERE tracking_key <> ''),
  lk AS (SELECT l.tracking_key, pk.tracking_key IS NOT NULL AS hit FROM l
         LEFT JOIN pk ON pk.tracking_key = l.tracking_key),
  s AS (SELECT count(*) AS lines, count(*) FILTER (WHERE hit) AS matched_lines,
               count(DISTINCT tracking_key) AS keys,
               count(DISTINCT tracking_key) FILTER (WHERE hit) AS matched_keys FROM lk),
  u AS (SELECT coalesce(list(tracking_key ORDER BY tracking_key), CAST([] AS VARCHAR[])) AS sample
        FROM (SELECT DISTINCT tracking_key FROM lk WHERE NOT hit ORDER BY tracking_key LIMIT 5))
SELECT lines, matched_lines, {ratio('matched_lines', 'lines')} AS line_rate, keys, matched_keys,
       {ratio('matched_keys', 'keys')} AS key_rate, u.sample AS unmatched_sample FROM s, u""")
    q["grain_check"] = pnl_sql("""
, t AS (
  SELECT 'group_id_repeats' AS "check",
         (SELECT count(*) FROM (SELECT id FROM order_item_groups GROUP BY id HAVING count(*) > 1))
           AS v
  UNION ALL SELECT 'items_orphan_group', (SELECT count(*) FROM order_items i WHERE NOT EXISTS
                   (SELECT 1 FROM order_item_groups g WHERE g.id = i.item_group_id))
  UNION ALL SELECT 'items_orphan_order', (SELECT count(*) FROM order_items i WHERE NOT EXISTS
                   (SELECT 1 FROM orders_c o WHERE o.order_id = i.order_id))
  UNION ALL SELECT 'rows_preserved', CASE WHEN (SELECT count(*) FROM order_items)
                                          = (SELECT count(*) FROM items_e) THEN 1 ELSE 0 END
  UNION ALL SELECT 'units', (SELECT count(*) FROM order_items)
  UNION ALL SELECT 'naive_units', (SELECT coalesce(sum(coalesce(quantity, 0)), 0) FROM items_e)
  UNION ALL SELECT 'control_units', (SELECT coalesce(sum(g.quantity), 0) FROM order_item_groups g
                   WHERE EXISTS (SELECT 1 FROM order_items i WHERE i.item_group_id = g.id))
  UNION ALL SELECT 'item_sales', (SELECT coalesce(sum(customer_price_per_item_eur), 0)
                                  FROM items_e WHERE status = 'live')
  UNION ALL SELECT 'order_sales', (SELECT coalesce(sum(sales), 0) FROM orders_c WHERE NOT cancelled))
SELECT "check", CAST(v AS DOUBLE) AS value FROM t""")
    num = [f.name for f in SCHEMAS["customer_orders"].fields
           if f.dataType.typeName() in ("decimal", "double") and f.name != "id"]
    per_col = " UNION ALL ".join(
        f"SELECT channel, '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share, "
        f"count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_share, "
        f"count(*) FILTER (WHERE {c} < 0) / count(*) AS negative_share, "
        f"count(*) FILTER (WHERE {c} > 0) / count(*) AS positive_share, "
        f"coalesce(sum(CAST({c} AS DOUBLE)), 0.0) AS total FROM co GROUP BY channel" for c in num)
    q["fill_profile"] = pnl_sql(f"""
, co AS (SELECT c.*, {channel_sql('o.source')} AS channel FROM customer_orders c
         JOIN orders_c o ON o.order_id = c.id)
{per_col}""")
    shape = ("regexp_replace(regexp_replace(origin_order_id, '[0-9]', '9', 'g'), "
             "'[A-Za-z]', 'A', 'g')")
    q["zero_sales_missingness"] = pnl_sql(f"""
, d AS (
  SELECT order_amount_eur IS NULL OR order_amount_eur = 0 AS z,
         coalesce(state, '(null)') AS state_v, coalesce(source, '(null)') AS source_v,
         coalesce(currency, '(null)') AS currency_v,
         coalesce(CAST(year(CAST(try_strptime(substr(origin_created, 1, 10), '%Y-%m-%d') AS DATE))
                       AS VARCHAR), '(null)') AS year_v,
         coalesce({shape}, '(null)') AS id_shape_v
  FROM customer_orders),
  long AS (
  {' UNION ALL '.join(f"SELECT '{k}' AS dimension, {k}_v AS value, z FROM d"
                      for k in ('state', 'source', 'currency', 'year', 'id_shape'))}),
  g AS (SELECT dimension, value, count(*) AS orders, count(*) FILTER (WHERE z) AS zero_orders
        FROM long GROUP BY dimension, value),
  r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY orders DESC, value) AS rn
        FROM g)
SELECT dimension, value, orders, zero_orders, CAST(zero_orders AS DOUBLE) / orders AS zero_rate
FROM r WHERE rn <= 25""")
    q["country_recovery"] = pnl_sql(f"""
, o AS (SELECT source, cancelled,
               coalesce(regexp_matches(origin_order_id, '-[A-Z]{{2}}-'), false) AS id_hint,
               coalesce(upper({trimmed('currency')}) IN ('GBP', 'CHF', 'CAD', 'JPY', 'AUD', 'USD'),
                        false) AS currency_hint,
               regexp_matches(source, '_[A-Z]{{2}}$') AS source_hint
        FROM orders_c WHERE country = '??')
SELECT source, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE id_hint) AS id_hint, count(*) FILTER (WHERE currency_hint) AS currency_hint,
       count(*) FILTER (WHERE source_hint) AS source_hint,
       count(*) FILTER (WHERE id_hint OR currency_hint OR source_hint) AS any_hint
FROM o GROUP BY ROLLUP (source)""")
    pairs = " UNION ALL ".join(
        f"SELECT '{name}' AS pair, CAST(o.{a} AS DOUBLE) AS a, CAST(c.s AS DOUBLE) AS b "
        f"FROM customer_orders o JOIN (SELECT order_id, sum({b}) AS s FROM "
        f"{'parcels' if table == 'parcels' else 'order_items'} WHERE {b} IS NOT NULL "
        f"GROUP BY order_id) c ON c.order_id = o.id WHERE o.{a} IS NOT NULL"
        for name, a, table, b in RECONCILE_PAIRS)
    q["reconcile_order_costs"] = f"""
WITH l AS ({pairs}), g AS (SELECT *, round(a - b, 4) AS gap, abs(round(a - b, 4)) AS abs_gap FROM l)
SELECT pair, count(*) AS n, sum(a) AS sum_a, sum(b) AS sum_b, avg(gap) AS mean_gap,
       median(gap) AS median_gap, avg(abs_gap) AS mean_abs, median(abs_gap) AS median_abs,
       max(abs_gap) AS max_abs, avg(CASE WHEN abs_gap < 0.01 THEN 1.0 ELSE 0.0 END) AS under_cent,
       avg(CASE WHEN abs_gap < 1 THEN 1.0 ELSE 0.0 END) AS under_one,
       avg(CASE WHEN abs_gap > 1 THEN 1.0 ELSE 0.0 END) AS over_one,
       avg(CASE WHEN abs_gap > 0.01 * abs(a) THEN 1.0 ELSE 0.0 END) AS over_1pct,
       avg(CASE WHEN abs_gap > 0.05 * abs(b) THEN 1.0 ELSE 0.0 END) AS over_5pct,
       CASE WHEN isnan(covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b))) THEN NULL
            ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS corr
FROM g GROUP BY pair"""
    q["implied_sales"] = """
WITH per AS (SELECT order_id, sum(customer_price_per_item_eur * quantity) AS price_qty,
                    sum(list_price_eur * quantity) AS list_qty
             FROM order_item_groups WHERE order_id IS NOT NULL GROUP BY order_id),
  o AS (SELECT CAST(c.order_amount_eur AS DOUBLE) AS amt, CAST(p.price_qty AS DOUBLE) AS price_qty,
               CAST(p.list_qty AS DOUBLE) AS list_qty,
               CASE WHEN c.gross_margin <> 0 THEN CAST(c.gross_profit_eur AS DOUBLE) / c.gross_margin
               END AS profit_margin,
               CAST(c.gross_profit_eur + c.product_cost_eur AS DOUBLE) AS profit_goods
        FROM customer_orders c LEFT JOIN per p ON p.order_id = c.id),
  long AS (SELECT 'price_qty' AS estimator, amt, price_qty AS e FROM o
           UNION ALL SELECT 'list_qty', amt, list_qty FROM o
           UNION ALL SELECT 'profit_margin', amt, profit_margin FROM o
           UNION ALL SELECT 'profit_goods', amt, profit_goods FROM o)
SELECT estimator, count(e) AS with_estimate,
       count(*) FILTER (WHERE e IS NOT NULL AND amt <> 0 AND abs(e - amt) <= 0.01) AS agree,
       coalesce(sum(e), 0.0) AS total,
       count(*) FILTER (WHERE (amt IS NULL OR amt = 0) AND e > 0) AS zero_sales_orders,
       coalesce(sum(e) FILTER (WHERE (amt IS NULL OR amt = 0) AND e > 0), 0.0) AS recovered
FROM long GROUP BY estimator"""
    q["cancellation_transport_impact"] = pnl_sql(f"""
, j AS (SELECT r.*, o.cancelled FROM retained r JOIN orders_c o ON o.order_id = r.order_id)
SELECT count(*) FILTER (WHERE cancelled) AS parcels_cancelled,
       CAST(coalesce(sum(retained_cost) FILTER (WHERE cancelled), 0) AS DECIMAL(18,4))
         AS retained_cancelled,
       count(*) FILTER (WHERE cancelled AND provenance = 'invoiced') AS invoiced_cancelled,
       {ratio("count(*) FILTER (WHERE provenance = 'invoiced')", 'count(*)')} AS match_rate_all,
       {ratio("count(*) FILTER (WHERE NOT cancelled AND provenance = 'invoiced')",
              'count(*) FILTER (WHERE NOT cancelled)')} AS match_rate_live
FROM j""")
    q["cost_basis_impact"] = pnl_sql("""
, l AS (SELECT 'retained' AS basis, outbound, gross_profit FROM pnl
        UNION ALL
        SELECT 'estimate', shipping_estimate, gross_profit + outbound - shipping_estimate FROM pnl)
SELECT basis, CAST(coalesce(sum(outbound), 0) AS DECIMAL(18,4)) AS outbound,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18,4)) AS gross_profit,
       count(*) FILTER (WHERE gross_profit < 0) AS losing_orders,
       CAST(coalesce(sum(gross_profit) FILTER (WHERE gross_profit < 0), 0) AS DECIMAL(18,4)) AS losses
FROM l GROUP BY basis""")
    q["cancellation_audit"] = pnl_sql("""
, mixed AS (SELECT count(*) AS n FROM (
              SELECT package_id FROM items_e WHERE package_id IS NOT NULL GROUP BY package_id
              HAVING bool_or(status <> 'live') AND bool_or(status = 'live'))),
  charged AS (SELECT CAST(returns_and_refunds_eur AS DOUBLE) / CAST(product_cost_eur AS DOUBLE) AS r
              FROM orders_c WHERE cancelled AND product_cost_eur > 0 AND returns_and_refunds_eur > 0)
SELECT CAST((SELECT n FROM mixed) AS BIGINT) AS mixed_parcels,
       CAST((SELECT count(*) FROM charged) AS BIGINT) AS cancelled_charged,
       (SELECT median(r) FROM charged) AS median_ratio""")
    q["match_ambiguity"] = pnl_sql("""
, reused AS (SELECT tracking_key, count(*) AS parcels FROM dated GROUP BY tracking_key
             HAVING count(*) > 1),
  rp AS (SELECT d.* FROM dated d JOIN reused r ON r.tracking_key = d.tracking_key),
  probe AS (
  SELECT p.parcel_id AS probe_id, c.parcel_id AS cand_id,
         CASE WHEN p.parcel_date IS NULL OR c.parcel_date IS NULL THEN 1000000000
              ELSE abs(date_diff('day', c.parcel_date, p.parcel_date)) END AS delta,
         p.tracking_key
  FROM rp p JOIN dated c ON c.tracking_key = p.tracking_key),
  best AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY delta, cand_id) AS rn
           FROM probe),
  selfm AS (SELECT tracking_key, count(*) AS n FROM best
            WHERE rn = 1 AND delta <= 7 AND cand_id = probe_id GROUP BY tracking_key),
  same AS (SELECT tracking_key, sum(k) AS n FROM (
             SELECT tracking_key, parcel_date, count(*) AS k FROM rp
             WHERE parcel_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
  lines AS (SELECT tracking_key, count(*) AS n FROM lines_c WHERE tracking_key <> ''
            GROUP BY tracking_key)
SELECT r.tracking_key, r.parcels, coalesce(l.n, 0) AS invoice_lines,
       CAST(coalesce(s.n, 0) AS BIGINT) AS same_date, coalesce(m.n, 0) AS self_matches
FROM reused r LEFT JOIN lines l ON l.tracking_key = r.tracking_key
LEFT JOIN same s ON s.tracking_key = r.tracking_key
LEFT JOIN selfm m ON m.tracking_key = r.tracking_key""")
    q["implied_sales_by_group_type"] = """
SELECT group_type, count(*) AS groups, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(customer_price_per_item_eur * quantity), 0) AS DOUBLE) AS price_qty,
       CAST(coalesce(sum(list_price_eur * quantity), 0) AS DOUBLE) AS list_qty
FROM order_item_groups GROUP BY group_type"""
    return q


REFERENCE_SQL = _reference_sql()
