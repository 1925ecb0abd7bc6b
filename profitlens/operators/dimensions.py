"""Dimensions: channels, countries and the day calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.functions.columns import iso_weekday, monday_week, yyyymm
from profitlens.functions.rules import channel_of, channel_sort, peer_of, source_label

OTHER = "Other"


def build_channels(orders: DataFrame) -> DataFrame:
    """One row per observed conformed source with channel, sort order, peer and label.

    The mapping itself is a column expression (:func:`channel_of`), so fact
    queries attach a channel without joining this table.
    """
    src = orders.select("source").distinct().withColumn("channel", channel_of("source"))
    return src.select(
        "source",
        "channel",
        channel_sort("channel").alias("sort"),
        peer_of("source").alias("peer"),
        source_label("source").alias("label"),
    )


def build_countries(orders: DataFrame, country_ref: DataFrame) -> DataFrame:
    """One row per observed conformed country code with name, zone and continent.

    A code without a reference row, or with a null name, is its own name; a
    missing zone or continent is 'Other'.  ``country_ref`` is a fixed-size
    lookup; the planner broadcasts it from its statistics.
    """
    codes = orders.select(F.col("country").alias("code")).distinct()
    ref = country_ref.select("code", "name", "zone", "continent")
    j = codes.join(ref, "code", "left")
    return j.select(
        "code",
        F.coalesce("name", "code").alias("name"),
        F.coalesce("zone", F.lit(OTHER)).alias("zone"),
        F.coalesce("continent", F.lit(OTHER)).alias("continent"),
    )


def build_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``week`` starts on Monday and restarts on 1 January; ``weekday`` is Monday
    = 1 … Sunday = 7; month and day names are English.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))),
                             F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        "date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        yyyymm(d).alias("yyyymm"),
        monday_week(d).alias("week"),
        iso_weekday(d).alias("weekday"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def with_channel(df: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``channel`` and ``peer`` computed from the source, without a join."""
    return df.withColumns({"channel": channel_of(source_col), "peer": peer_of(source_col)})


def _reference_sql():
    from profitlens.operators.facts import pnl_sql
    from profitlens.functions.sqltext import channel_sql, peer_sql
    q = {}
    label = ("array_to_string(list_transform(string_split(lower(replace(source, '_', ' ')), ' '), "
             "lambda w: upper(w[1]) || w[2:]), ' ')")
    q["build_channels"] = pnl_sql(f"""
, s AS (SELECT DISTINCT source FROM orders_c)
SELECT source, {channel_sql('source')} AS channel,
       CAST(CASE {channel_sql('source')} WHEN 'B2C' THEN 1 WHEN 'B2B' THEN 2
            WHEN 'Marketplaces' THEN 3 WHEN 'Shop' THEN 4 ELSE 99 END AS INTEGER) AS sort,
       {peer_sql('source')} AS peer, {label} AS label
FROM s""")
    q["build_countries"] = pnl_sql("""
, codes AS (SELECT DISTINCT country AS code FROM orders_c)
SELECT c.code, coalesce(r.name, c.code) AS name, coalesce(r.zone, 'Other') AS zone,
       coalesce(r.continent, 'Other') AS continent
FROM codes c LEFT JOIN country_ref r ON r.code = c.code""")
    q["build_calendar"] = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2026-06-30',
                                              INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(year(date) * 100 + month(date) AS INTEGER) AS yyyymm,
       CAST(floor((dayofyear(date) - 1 + isodow(CAST(date_trunc('year', date) AS DATE)) - 1) / 7) + 1
            AS INTEGER) AS week,
       CAST(isodow(date) AS INTEGER) AS weekday, strftime(date, '%B') AS month_name,
       strftime(date, '%A') AS day_name
FROM d"""
    return q


REFERENCE_SQL = _reference_sql()
