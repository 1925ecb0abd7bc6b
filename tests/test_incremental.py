"""Deliveries leave the stored model equal to one built from everything at once."""

from frames import data_root
from pyspark.sql import functions as F

from profitlens.functions.columns import parse_day_first, parse_iso_date_prefix
from profitlens.operators.facts import ORDER_PNL_COLUMNS
from profitlens.operators.matching import RETAINED_COLUMNS
from profitlens.plans.incremental import ProfitStore
from profitlens.plans.model import ProfitModel
from profitlens.sources.tables import RawTables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def split(raw, day):
    """Two deliveries: what is dated on or after ``day`` comes second."""
    late = F.coalesce(parse_iso_date_prefix("origin_created") >= day, F.lit(False))
    late_line = F.coalesce(parse_day_first("invoice_date") >= day, F.lit(False))
    orders, lines = raw.customer_orders, raw.carrier_invoices
    ids = orders.where(late).select(F.col("id").alias("order_id"))
    parts = []
    for how, is_late in (("left_anti", ~late), ("left_semi", late)):
        parts.append(RawTables(
            customer_orders=orders.where(is_late), order_items=raw.order_items.join(ids, "order_id", how),
            parcels=raw.parcels.join(ids, "order_id", how),
            carrier_invoices=lines.where(late_line if how == "left_semi" else ~late_line)))
    return parts


def test_updates_equal_a_full_build(spark, workdir):
    raw = RawTables.read(spark, f"{data_root()}/sf0.001")
    first, second = split(raw, "2026-03-01")
    store = ProfitStore(spark, f"{workdir}/store")
    assert store.update(first).where("change <> 'new'").count() == 0
    before = {r["order_id"]: r["gross_profit"] for r in store.order_profits().collect()}
    changes = store.update(second).collect()
    full = ProfitModel(raw)
    assert rows(store.order_profits().select(*ORDER_PNL_COLUMNS)) == rows(full.pnl.select(*ORDER_PNL_COLUMNS))
    assert rows(store.parcel_costs().select(*RETAINED_COLUMNS)) == rows(full.retained.select(*RETAINED_COLUMNS))
    after = {r["order_id"]: r["gross_profit"] for r in store.order_profits().collect()}
    assert {r["order_id"]: (r["change"], r["gross_profit_before"], r["gross_profit"]) for r in changes} == {
        i: ("updated" if i in before else "new", before.get(i), p) for i, p in after.items()
        if i not in before or before[i] != p}
    assert {"new", "updated"} == {r["change"] for r in changes}
    assert store.update(second).count() == 0
    assert rows(store.order_profits().select(*ORDER_PNL_COLUMNS)) == rows(full.pnl.select(*ORDER_PNL_COLUMNS))


def test_reused_tracking_number_moves_an_old_line(spark, workdir):
    # Made up: parcel 20 takes the invoice of parcel 10, which falls back to its estimate.
    def tables(orders, parcels, lines):
        from profitlens.sources.tables import SCHEMAS
        given = {"customer_orders": orders, "order_items": [], "parcels": parcels, "carrier_invoices": lines}
        return RawTables(**{t: spark.createDataFrame(
            [tuple(r.get(c) for c in SCHEMAS[t].fieldNames()) for r in own], SCHEMAS[t]) for t, own in given.items()})

    from decimal import Decimal
    store = ProfitStore(spark, f"{workdir}/store")
    line = {"feed": "a.csv", "layout": "colissimo", "invoice_date": "20/05/2026", "tracking": " k1", "cost": "7,50"}
    store.update(tables([{"id": 1, "origin_created": "2026-01-01"}],
                        [{"id": 10, "order_id": 1, "tracking_id": "K1", "shipping_cost_eur": Decimal(3)}], [line, line]))
    assert [r["gross_profit"] for r in store.order_profits().collect()] == [Decimal(-15)]
    changes = store.update(tables([{"id": 2, "origin_created": "2026-05-19"}],
                                  [{"id": 20, "order_id": 2, "tracking_id": "k1 "}], [line]))
    assert sorted(map(tuple, changes.collect())) == [
        (1, "updated", Decimal(-15), Decimal(-3)), (2, "new", None, Decimal(-15))]


def test_first_delivery_is_written_once(spark, workdir, monkeypatch):
    from profitlens.plans import incremental
    from test_plans_at_size import small_files
    raw = small_files(spark, workdir)
    checkpoints = []
    cut = incremental.cut_lineage
    monkeypatch.setattr(incremental, "cut_lineage", lambda df: checkpoints.append(df.columns) or cut(df))
    ProfitStore(spark, f"{workdir}/store").update(raw)
    assert not any("order_amount_eur" in c or "tracking" in c or "tracking_id" in c for c in checkpoints)


def test_stored_tables_are_looked_up_once_per_delivery(spark, workdir, monkeypatch):
    from test_plans_at_size import _plan, small_files
    raw = small_files(spark, workdir)
    store = ProfitStore(spark, f"{workdir}/store")
    assert "Join" not in _plan(store.update(raw))
    looked_up = []
    read = ProfitStore._read
    monkeypatch.setattr(ProfitStore, "_read", lambda self, table, schema: looked_up.append(table) or read(
        self, table, schema))
    assert store.update(raw).count() == 0
    assert sorted(looked_up) == ["carrier_invoices", "customer_orders", "order_items", "order_profits", "parcels"]


def test_replaced_rows_and_missing_keys_equal_a_full_build(spark, workdir):
    # Made up: parcel 10 gets another number, order 2 another date; parcels 12 and 13 have no number, 13 no order.
    from decimal import Decimal

    from frames import rows_of

    def tables(orders, items, parcels, lines):
        return RawTables(customer_orders=rows_of(spark, "customer_orders", orders),
                         order_items=rows_of(spark, "order_items", items), parcels=rows_of(spark, "parcels", parcels),
                         carrier_invoices=rows_of(spark, "carrier_invoices", lines))

    def parcel(i, order, number, cost):
        return {"id": i, "order_id": order, "tracking_id": number, "shipping_cost_eur": Decimal(cost)}

    lines = [{"feed": "a.csv", "layout": "colissimo", "invoice_date": "05/01/2026", "tracking": n, "cost": "7,50"}
             for n in ("K1", "K2")]
    orders = [{"id": 1, "origin_created": "2026-01-01"}, {"id": 2, "origin_created": "2026-03-01"}]
    item = {"id": 5, "order_id": 1, "generic_costs_eur": Decimal(1)}
    kept = parcel(11, 1, "K1", 4)
    late = ([orders[1] | {"origin_created": "2026-01-05"}], [item | {"order_id": 2}],
            [parcel(10, 2, "K2", 3), parcel(12, 1, None, 6), parcel(13, None, None, 8)], [])
    store = ProfitStore(spark, f"{workdir}/store")
    store.update(tables(orders, [item], [parcel(10, 2, "K1", 3), kept, parcel(12, 1, None, 5)], lines))
    store.update(tables(*late))
    full = ProfitModel(tables([orders[0], *late[0]], late[1], [kept, *late[2]], lines))
    assert rows(store.order_profits().select(*ORDER_PNL_COLUMNS)) == rows(full.pnl.select(*ORDER_PNL_COLUMNS))
    assert rows(store.parcel_costs()) == rows(full.retained.select(*RETAINED_COLUMNS))
