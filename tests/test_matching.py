"""Invoice matching rules on hand-made parcels and invoice lines."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import d, rows_of
from profitlens.operators.matching import NO_DATE_GAP, resolve_probes
from profitlens.plans.model import ProfitModel
from profitlens.sources.tables import RawTables
from profitlens.streaming.invoice_stream import candidate_summary, match_stream

# Parcels (id, tracking, order date); parcel 6's order has no date.
PARCELS = [(1, "A", "2025-01-01"), (2, "B", "2025-01-01"), (3, "B", "2025-03-01"),
           (4, "C", "2025-01-08"), (5, "C", "2025-01-12"), (6, "D", None),
           (7, "D", "2025-01-01"), (8, "", "2025-01-01")]

# Invoice lines (tracking, date, cost) and the parcel each must get (None: unmatched,
# "drop": the line leaves the output) with the candidate count.
LINES = [
    ("A", "31/12/2025", "5,00", 1, 1),      # a lone candidate ignores distance
    ("A", "", "-1,00", 1, 1),               # a credit without a date
    ("B", "08/03/2025", "6,00", 3, 2),      # exactly seven days
    ("B", "09/03/2025", "7,00", None, 2),   # eight days
    ("B", "", "2,00", None, 2),             # no date to choose by
    ("C", "10/01/2025", "0,00", 4, 2),      # tie goes to the lower id
    ("D", "02/01/2025", "3,00", 7, 2),      # an undated candidate loses
    ("Z", "01/01/2025", "9,00", None, 0),   # unknown key, kept unmatched
    ("", "01/01/2025", "1,00", "drop", 0),  # empty key leaves the output
    ("A", "01/01/2025", "", "drop", 0),     # no cost: dropped at ingestion
]


@pytest.fixture(scope="module")
def model(spark):
    orders = rows_of(spark, "customer_orders", [
        {"id": 100 + pid, "state": "SHIPPED", "source": "WEBSITE",
         "origin_created": (date + " 10:00:00") if date else None}
        for pid, _, date in PARCELS])
    parcels = rows_of(spark, "parcels", [
        {"id": pid, "order_id": 100 + pid, "tracking_id": key,
         "shipping_cost_eur": Decimal("4.0000")} for pid, key, _ in PARCELS])
    invoices = rows_of(spark, "carrier_invoices", [
        {"feed": "chronopost_2025_01.csv", "layout": "chronopost_2025", "invoice_no": f"F{i}",
         "invoice_date": date, "tracking": key, "service": "Chronopost", "weight_kg": "1,0",
         "cost": cost} for i, (key, date, cost, _, _) in enumerate(LINES)])
    empty_items = rows_of(spark, "order_items", [])
    return ProfitModel(RawTables(customer_orders=orders, parcels=parcels,
                                 carrier_invoices=invoices, order_items=empty_items))


def _check(rows):
    got = sorted((r["invoice_no"], r["parcel_id"], r["candidates"]) for r in rows)
    want = sorted((f"F{i}", p, n) for i, (_, _, _, p, n) in enumerate(LINES) if p != "drop")
    assert got == want


def test_batch_matching(model):
    _check(model.matched.collect())


def test_stream_matcher_agrees(model):
    summary = candidate_summary(model.dated_parcels)
    _check(match_stream(model.invoices, summary).collect())


def test_retained_cost(model):
    r = {row["parcel_id"]: row for row in model.retained.collect()}
    assert r[1]["invoice_lines"] == 2 and r[1]["retained_cost"] == Decimal("4.0000")
    assert r[3]["retained_cost"] == Decimal("6.0000") and r[3]["provenance"] == "invoiced"
    # an invoiced zero replaces the estimate
    assert r[4]["retained_cost"] == Decimal("0.0000") and r[4]["provenance"] == "invoiced"
    assert r[5]["retained_cost"] == Decimal("4.0000") and r[5]["provenance"] == "estimate"
    assert len(r) == len(PARCELS)


def test_cost_conservation(model):
    matched = model.matched.agg(F.sum(F.when(F.col("parcel_id").isNotNull(), F.col("cost")))).first()[0]
    invoiced = model.retained.agg(F.sum("invoiced_cost")).first()[0]
    assert matched == invoiced


def test_repeated_and_missing_keys(spark):
    # Made up: parcel 1 comes twice with different orders; one parcel has no id, others no tracking number.
    parcels = spark.createDataFrame([
        (1, 12, "K", d("2025-01-01")), (1, 11, "K", d("2025-01-01")), (None, 13, "N", d("2025-01-01")),
        (2, None, None, d("2025-01-01")), (3, 14, "", d("2025-01-01"))],
        "parcel_id long, order_id long, tracking_key string, parcel_date date")
    probes = spark.createDataFrame([
        ("K", d("2025-01-02")), ("K", None), ("N", d("2025-02-01")), (None, d("2025-01-01")), ("", d("2025-01-01")),
        ("Q", d("2025-01-01"))], "tracking_key string, invoice_date date")
    got = {(r["tracking_key"], r["invoice_date"]): tuple(r)[2:] for r in resolve_probes(probes, parcels).collect()}
    assert got == {("K", d("2025-01-02")): (2, 1, 1, 11), ("K", None): (2, NO_DATE_GAP, None, None),
                   ("N", d("2025-02-01")): (1, 31, None, 13)}
    assert resolve_probes(probes, parcels.limit(0)).count() == 0
