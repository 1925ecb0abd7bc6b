"""The matcher against a brute-force matcher when one tracking number is shared by a third
of all parcels (a placeholder number), with many invoice lines on it.

All parcels, orders and invoice lines here are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal

from frames import rows_of
from profitlens.plans.model import ProfitModel
from profitlens.sources.tables import RawTables
from profitlens.streaming.invoice_stream import candidate_summary, match_stream

TOLERANCE = 7
NO_DATE = 1_000_000_000


def _data(seed=11, parcels=1500):
    rng = random.Random(seed)
    start = dt.date(2024, 1, 1)
    rows = []
    for pid in range(1, parcels + 1):
        if pid % 3 == 0:
            key = "PLACEHOLDER1"                                   # the hot number
        else:
            key = f"6A{rng.randrange(400):011d}"                   # reused now and then
        day = None if rng.random() < 0.05 else start + dt.timedelta(days=rng.randrange(300))
        rows.append((pid, key, day))
    lines = []
    keys = [r[1] for r in rows] + ["UNKNOWN1", ""]
    for i in range(1200):
        key = "PLACEHOLDER1" if i % 2 == 0 else rng.choice(keys)
        day = None if rng.random() < 0.05 else start + dt.timedelta(days=rng.randrange(320))
        lines.append((f"L{i}", key, day))
    return rows, lines


def _brute_force(parcels, lines):
    by_key = {}
    for pid, key, day in parcels:
        if key:
            by_key.setdefault(key, []).append((pid, day))
    out = {}
    for no, key, day in lines:
        if not key:
            continue
        cands = by_key.get(key, [])
        if not cands:
            out[no] = (None, 0)
            continue
        scored = sorted(((abs((day - d).days) if day and d else NO_DATE, pid) for pid, d in cands))
        delta, pid = scored[0]
        out[no] = (pid if len(cands) == 1 or delta <= TOLERANCE else None, len(cands))
    return out


def _model(spark, parcels, lines):
    orders = rows_of(spark, "customer_orders", [
        {"id": 10_000 + pid, "state": "SHIPPED", "source": "WEBSITE",
         "origin_created": day.isoformat() if day else None} for pid, _, day in parcels])
    p = rows_of(spark, "parcels", [
        {"id": pid, "order_id": 10_000 + pid, "tracking_id": key,
         "shipping_cost_eur": Decimal("1.0000")} for pid, key, _ in parcels])
    inv = rows_of(spark, "carrier_invoices", [
        {"feed": "colissimo_2024_01.csv", "layout": "colissimo", "invoice_no": no,
         "invoice_date": day.strftime("%d/%m/%Y") if day else "", "tracking": key,
         "service": "Colissimo", "cost": "2,00"} for no, key, day in lines])
    return ProfitModel(RawTables(customer_orders=orders, parcels=p, carrier_invoices=inv,
                                 order_items=rows_of(spark, "order_items", [])))


def test_hot_tracking_number_matches_brute_force(spark):
    parcels, lines = _data()
    model = _model(spark, parcels, lines)
    want = _brute_force(parcels, lines)
    for rows in (model.matched.collect(),
                 match_stream(model.invoices, candidate_summary(model.dated_parcels)).collect()):
        got = {r["invoice_no"]: (r["parcel_id"], r["candidates"]) for r in rows}
        assert got == want
        owners = {r["invoice_no"]: r["order_id"] for r in rows}
        assert all(owners[n] == (p + 10_000 if p else None) for n, (p, _) in got.items())
