"""Plans and layouts that keep tasks and the driver small when the inputs are large."""

from frames import rows_of

from profitlens.plans import model as model_module
from profitlens.plans import reports
from profitlens.plans.model import ProfitModel
from profitlens.sources.tables import SCHEMAS, RawTables


def small_files(spark, workdir) -> RawTables:
    # One made-up order; its files are far below every broadcast limit.
    rows = {"customer_orders": [{"id": 1, "origin_created": "2026-01-01"}], "order_items": [{"id": 5, "order_id": 1}],
            "parcels": [{"id": 10, "order_id": 1, "tracking_id": "K1"}],
            "carrier_invoices": [{"feed": "a.csv", "layout": "colissimo", "invoice_date": "05/01/2026",
                                  "tracking": "K1", "cost": "7,50"}]}
    for table in SCHEMAS:
        rows_of(spark, table, rows.get(table, [])).write.parquet(f"{workdir}/{table}.parquet")
    return RawTables.read(spark, workdir)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_invoice_lines_are_not_broadcast_however_small_their_file_looks(spark, workdir):
    assert "Broadcast" not in _plan(ProfitModel(small_files(spark, workdir)).pnl)


def test_overview_matches_the_invoices_once(spark, workdir, monkeypatch):
    written = []
    cut = model_module.cut_lineage
    monkeypatch.setattr(model_module, "cut_lineage", lambda df: written.append(df) or cut(df))
    tables = reports.channel_overview(ProfitModel(small_files(spark, workdir)))
    assert len(written) == 1
    assert all("carrier_invoices" not in _plan(t) and "tracking" not in _plan(t) for t in tables.values())


def test_units_of_a_bulk_order_are_not_sorted_to_find_their_order(spark, workdir):
    assert "ShuffledHashJoin" in _plan(ProfitModel(small_files(spark, workdir)).items)


def test_matching_reads_parcels_orders_and_their_dates_once(spark, workdir):
    plan = _plan(ProfitModel(small_files(spark, workdir)).matched)
    assert plan.count("/parcels.parquet") == plan.count("/customer_orders.parquet") == 1


def test_parcel_estimates_are_shuffled_once(spark, workdir):
    plan = _plan(ProfitModel(small_files(spark, workdir)).retained)
    assert sum("estimated_cost" in line for line in plan.splitlines()) == 1
