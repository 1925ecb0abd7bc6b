"""Column rules: tracking keys, carriers, languages, channels, calendar weeks and bands."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.functions.columns import (
    blank_to,
    monday_week,
    parse_day_first,
    parse_decimal_comma,
    tracking_key,
)
from profitlens.functions.rules import (
    carrier_from_tracking,
    channel_of,
    language_of_isbn,
    peer_of,
)
from profitlens.operators.dimensions import build_calendar


def _one(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("raw,key,carrier", [
    ("6a12345678901", "6A12345678901", "La Poste"),
    ("\t6A12345678901 ", "6A12345678901", "La Poste"),
    (" 6A12345678901", "6A12345678901", "La Poste"),
    ("6A123456789012", "6A123456789012", "INCONNU"),       # 6A with length 14
    ("xw123456789fr", "XW123456789FR", "Chronopost"),
    ("1Z999", "1Z999", "UPS"),
    ("Q0131234", "Q0131234", "Postes Canada"),
    ("000000000000000001", "000000000000000001", "FedEx"),  # leading zeros survive
    ("123456789012", "123456789012", "DHL"),
    ("1234567890", "1234567890", "INCONNU"),               # ten digits is unknown
    ("12345678", "12345678", "Colis Privé"),
    ("Z8ABC", "Z8ABC", "Colis Privé"),
    (None, "", "INCONNU"),
    ("   ", "", "INCONNU"),
])
def test_tracking(spark, raw, key, carrier):
    df = spark.createDataFrame([(raw,)], "t string").select(tracking_key("t").alias("k"))
    row = df.select("k", carrier_from_tracking("k").alias("c")).first()
    assert (row["k"], row["c"]) == (key, carrier)


def test_numbers_and_dates(spark):
    rows = [("1 234,50", "31/02/2023"), ("1 234,5", "29/02/2024"), ("-7,01", ""),
            ("", "01/13/2024"), ("abc", None)]
    got = spark.createDataFrame(rows, "c string, d string").select(
        parse_decimal_comma("c").alias("c"), parse_day_first("d").alias("d")).collect()
    assert [str(r["c"]) if r["c"] is not None else None for r in got] == [
        "1234.5000", "1234.5000", "-7.0100", None, None]
    assert [r["d"] for r in got] == [None, dt.date(2024, 2, 29), None, None, None]


def test_languages(spark):
    isbns = ["978-2-1234", " 9791012 ", "9780000", "9781", "9783", "97884", "97888", "9785",
             None, ""]
    got = _one(spark, "i string", [(i,) for i in isbns], language_of_isbn("i"))
    assert got == ["FR", "FR", "EN", "EN", "DE", "ES", "IT", "OTHER", "OTHER", "OTHER"]


def test_channels_and_peers(spark):
    srcs = ["WEBSITE", "PRO_WEBSITE", "AMAZON_DE", "FNAC", "BOUTIQUE", "website", "MANUAL",
            "INCONNU"]
    df = spark.createDataFrame([(s,) for s in srcs], "s string")
    got = [(r[0], r[1]) for r in df.select(channel_of("s"), peer_of("s")).collect()]
    assert got == [("B2C", "WEBSITE"), ("B2B", "PRO_WEBSITE"), ("Marketplaces", "AMAZON"),
                   ("Marketplaces", "FNAC"), ("Shop", "AUTRES"), ("Other", "AUTRES"),
                   ("Other", "AUTRES"), ("Other", "AUTRES")]


def test_blank_to(spark):
    got = _one(spark, "s string", [(" fr\t",), ("",), (None,), (" ",)],
               F.upper(blank_to("s", "??")))
    assert got == ["FR", "??", "??", "??"]


def test_monday_weeks(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2021, 1, 4), dt.date(2024, 12, 31)]
    got = _one(spark, "d date", [(d,) for d in days], monday_week("d"))
    assert got == [1, 1, 2, 53]


def test_calendar(spark):
    cal = build_calendar(spark, "2024-02-27", "2024-03-02").collect()
    assert len(cal) == 5
    assert cal[2]["date"] == dt.date(2024, 2, 29) and cal[2]["day_name"] == "Thursday"
    assert cal[0]["weekday"] == 2 and cal[0]["month_name"] == "February"
    assert cal[0]["yyyymm"] == 202402 and cal[0]["quarter"] == 1
