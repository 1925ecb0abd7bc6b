"""Carrier invoice lines: reading the three CSV layouts, typing them and profiling feeds.

Invoice files arrive as semicolon CSVs with decimal commas and day-first dates.
They are read as text, mapped by header name onto one raw layout (the shape of
the ``carrier_invoices`` table), then typed by :func:`ingest_invoices`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.functions.columns import (
    parse_day_first,
    parse_decimal_comma,
    strip_ws,
    tracking_key,
)
from profitlens.functions.rules import carrier_from_service
from profitlens.functions.sqltext import french_number_sql, tracking_key_sql, trimmed
from profitlens.sources.files import read_csv_by_header

RAW_INVOICE_COLUMNS = (
    "feed", "layout", "invoice_no", "invoice_date", "tracking", "destination", "service",
    "weight_kg", "cost",
)

INVOICE_COLUMNS = (
    "feed", "layout", "invoice_no", "invoice_date", "tracking_key", "country", "carrier",
    "weight_kg", "cost", "currency",
)

# Header names of each invoice file layout, mapped to the raw invoice columns.
# The service label column is optional; files without one carry the layout's carrier name.
INVOICE_LAYOUTS: dict[str, dict[str, str]] = {
    "colissimo": {
        "Date": "invoice_date",
        "N° de colis": "tracking",
        "Destination": "destination",
        "Poids kg": "weight_kg",
        "TOTAL HT": "cost",
        "Service": "service",
    },
    "chronopost_2025": {
        "Facture": "invoice_no",
        "Date": "invoice_date",
        "N° de colis": "tracking",
        "Poids (kg)": "weight_kg",
        "TOTAL HT": "cost",
        "Service": "service",
    },
    "chronopost_2026": {
        "N° Facture": "invoice_no",
        "Date": "invoice_date",
        "N° de colis (N° objet)": "tracking",
        "Poids (kg)": "weight_kg",
        "TOTAL HT": "cost",
        "Service": "service",
    },
}
DEFAULT_SERVICE = {"colissimo": "Colissimo", "chronopost_2025": "Chronopost",
                   "chronopost_2026": "Chronopost"}

_BOM = "\ufeff"


def _conform_layout(raw: DataFrame, layout: str) -> DataFrame:
    """Files of one header as raw invoice lines."""
    mapping = INVOICE_LAYOUTS[layout]
    by_header = {c.lstrip(_BOM).strip(): c for c in raw.columns}
    cols = []
    for target in RAW_INVOICE_COLUMNS:
        header = next((h for h, t in mapping.items() if t == target and h in by_header), None)
        if target == "feed":
            name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
            cols.append(F.url_decode(name).alias("feed"))
        elif target == "layout":
            cols.append(F.lit(layout).alias("layout"))
        elif header is None:
            default = DEFAULT_SERVICE[layout] if target == "service" else None
            cols.append(F.lit(default).cast("string").alias(target))
        else:
            cols.append(F.col(f"`{by_header[header]}`").cast("string").alias(target))
    return raw.select(*cols)


def read_invoice_files(
    spark: SparkSession, paths_by_layout: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Read invoice CSV files of each layout into the raw invoice table.

    Columns are picked by header name, so reordered or extra columns do not
    matter, and a byte-order mark before the first header is ignored.  Every
    cell stays text; the feed is the file name.  All feeds are appended and
    duplicates are kept.
    """
    frames = []
    for layout, paths in paths_by_layout.items():
        paths = list(paths)
        if not paths:
            continue
        for raw in read_csv_by_header(spark, paths, {
                "sep": ";", "quote": '"', "escape": '"', "encoding": "UTF-8"}):
            frames.append(_conform_layout(raw, layout))
    if not frames:
        raise ValueError("no invoice files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ingest_invoices(raw: DataFrame) -> DataFrame:
    """Typed invoice lines with tracking key, canonical carrier and cost.

    A line whose cost is empty or does not parse is dropped; zero and negative
    costs (credits) stay, as do repeated lines and copied files.  Dates are
    day-first and null when impossible.  Colissimo lines take their country
    from the first word of the destination.
    """
    first_word = F.when(F.col("layout") == "colissimo",
                        F.split(strip_ws("destination"), " ").getItem(0))
    typed = raw.select(
        "feed",
        "layout",
        "invoice_no",
        parse_day_first("invoice_date").alias("invoice_date"),
        tracking_key("tracking").alias("tracking_key"),
        first_word.alias("country"),
        tracking_key("service").alias("_service"),
        parse_decimal_comma("weight_kg", "double").alias("weight_kg"),
        parse_decimal_comma("cost").alias("cost"),
        F.lit("EUR").alias("currency"),
    ).where(F.col("cost").isNotNull())
    return typed.select(*INVOICE_COLUMNS[:6], carrier_from_service("_service").alias("carrier"),
                        *INVOICE_COLUMNS[7:])

def profile_invoice_feeds(raw: DataFrame) -> DataFrame:
    """Per feed: lines, layouts, date span and how many dates and costs parse.

    ``date_format_ok`` accepts the day-first format when it parses over half the
    lines.  One pass, grouped by feed with partial aggregation.
    """
    d = parse_day_first("invoice_date")
    agg = raw.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("layout").alias("layouts"),
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count(d).alias("_dates"),
        F.count(parse_decimal_comma("cost")).alias("_costs"),
    )
    return agg.select(
        "feed", "lines", "layouts", "min_date", "max_date",
        (F.col("_dates") / F.col("lines")).alias("date_parse_share"),
        (F.col("_costs") / F.col("lines")).alias("cost_parse_share"),
        ((F.col("_dates") / F.col("lines")) > 0.5).alias("date_format_ok"),
    )


def _service_carrier_sql(expr: str) -> str:
    from profitlens.functions.rules import SERVICE_ALIASES
    whens = " ".join(f"WHEN '{a}' THEN '{c}'" for a, c in SERVICE_ALIASES.items())
    return f"CASE {tracking_key_sql(expr)} {whens} ELSE 'INCONNU' END"


# Reference query of ingest_carrier_invoices.
INVOICE_LINES_SQL = f"""
SELECT feed, layout, invoice_no,
       CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE) AS invoice_date,
       {tracking_key_sql('tracking')} AS tracking_key,
       CASE WHEN layout = 'colissimo' THEN {trimmed("split_part(destination, ' ', 1)")} END AS country,
       {_service_carrier_sql('service')} AS carrier,
       {french_number_sql('weight_kg', 'DOUBLE')} AS weight_kg,
       {french_number_sql('cost', 'DECIMAL(18,4)')} AS cost,
       'EUR' AS currency
FROM carrier_invoices
WHERE {french_number_sql('cost', 'DECIMAL(18,4)')} IS NOT NULL
"""

# Reference query of profile_invoice_feeds.
PROFILE_INVOICE_FEEDS_SQL = f"""
SELECT feed, count(*) AS lines, count(DISTINCT layout) AS layouts,
       min(CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE)) AS min_date,
       max(CAST(try_strptime(invoice_date, '%d/%m/%Y') AS DATE)) AS max_date,
       count(try_strptime(invoice_date, '%d/%m/%Y')) / count(*) AS date_parse_share,
       count({french_number_sql('cost', 'DECIMAL(18,4)')}) / count(*) AS cost_parse_share,
       count(try_strptime(invoice_date, '%d/%m/%Y')) / count(*) > 0.5 AS date_format_ok
FROM carrier_invoices GROUP BY feed
"""
