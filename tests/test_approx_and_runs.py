"""Sketch percentiles within their rank bounds; refresh and stream runs over the samples."""

import math

import pytest
from pyspark.sql import functions as F

from frames import data_root
from profitlens import jobs
from profitlens.operators.facts import COST_TERMS

RANK_ERROR = 0.001


def _within_rank(sorted_values, p, value):
    n = len(sorted_values)
    lo = min(max(math.floor((p - RANK_ERROR) * n), 1), n)
    hi = min(max(math.ceil((p + RANK_ERROR) * n), 1), n)
    return sorted_values[lo - 1] - 1e-9 <= value <= sorted_values[hi - 1] + 1e-9


@pytest.fixture(scope="module")
def sample():
    return f"{data_root()}/sf0.01"


def test_approx_basket_quantiles_within_rank(spark, sample):
    pnl = jobs.order_pnl(spark, sample)
    orders = jobs.load_order_exports(spark, sample)
    values = sorted(float(r["sales"]) for r in orders.where(F.col("sales") > 0).collect())
    rows = jobs.approx_basket_quantiles(spark, sample).collect()
    assert sorted(r["p"] for r in rows) == [10, 25, 50, 75, 90, 95, 99]
    for r in rows:
        assert r["n"] == len(values)
        assert _within_rank(values, r["p"] / 100, r["value"]), r
    assert pnl.count() == orders.count()


def test_approx_peer_medians_within_rank(spark, sample):
    pnl = jobs.order_pnl(spark, sample).join(
        jobs.build_channels(spark, sample).select("source", "peer"), "source")
    base = pnl.where((F.col("gross_profit") >= 0) & (F.col("net_sales") > 0)).collect()
    approx = {r["peer"]: r for r in jobs.approx_peer_cost_medians(spark, sample).collect()}
    peers = {r["peer"] for r in base}
    assert set(approx) == peers
    for peer in peers:
        rows = [r for r in base if r["peer"] == peer]
        assert approx[peer]["orders"] == len(rows)
        for c in COST_TERMS:
            ratios = sorted(float(r[c]) / float(r["net_sales"]) for r in rows)
            assert _within_rank(ratios, 0.5, approx[peer][f"median_{c}"]), (peer, c)


def test_refresh_equals_order_pnl_and_repeats(spark, sample):
    cols = ["order_id", "order_date", "country", "source", "cancelled", "revenue", "gross_profit"]
    want = sorted(tuple(r) for r in jobs.order_pnl(spark, sample).select(*cols).collect())
    first = sorted(tuple(r) for r in jobs.refresh_profit_model(spark, sample).collect())
    second = sorted(tuple(r) for r in jobs.refresh_profit_model(spark, sample).collect())
    assert first == want and second == want


def test_stream_restart_counts_each_line_once(spark, sample):
    cols = ["parcel_id", "invoice_lines", "invoiced_cost", "estimated_cost", "retained_cost",
            "provenance"]
    want = sorted(tuple(r) for r in jobs.retained_parcel_cost(spark, sample).select(*cols)
                  .collect())
    first = sorted(tuple(r) for r in jobs.invoice_cost_stream(spark, sample).collect())
    again = sorted(tuple(r) for r in jobs.invoice_cost_stream(spark, sample).collect())
    assert first == want and again == want


def test_stream_reads_folders_and_old_files(spark, workdir):
    """A table of part files counts in full, and so does a file dated long before the others."""
    import os
    import time

    from profitlens import jobs

    raw = f"{data_root()}/sf0.001"
    for table in ("customer_orders", "parcels", "order_items", "order_item_groups", "country_ref"):
        os.symlink(f"{raw}/{table}.parquet", f"{workdir}/{table}.parquet")
    lines = f"{workdir}/carrier_invoices.parquet"
    spark.read.parquet(f"{raw}/carrier_invoices.parquet").repartition(2).write.parquet(lines)
    part = next(f for f in sorted(os.listdir(lines)) if f.startswith("part-"))
    os.utime(f"{lines}/{part}", (time.time() - 30 * 86400,) * 2)
    streamed = {tuple(r) for r in jobs.invoice_cost_stream(spark, workdir).collect()}
    batch = jobs.retained_parcel_cost(spark, workdir).select(
        "parcel_id", "invoice_lines", "invoiced_cost", "estimated_cost", "retained_cost", "provenance")
    assert streamed == {tuple(r) for r in batch.collect()}


def test_cost_table_is_right_after_every_batch_and_a_replay(spark, workdir):
    from profitlens.plans.model import ProfitModel
    from profitlens.sources.tables import RawTables
    from profitlens.streaming import invoice_stream as st

    m = ProfitModel(RawTables.read(spark, f"{data_root()}/sf0.001"))
    parts = m.raw.carrier_invoices.randomSplit([1.0, 1.0, 1.0], seed=4)
    arrived, table = f"{workdir}/lines", f"{workdir}/costs"
    cols = ["parcel_id", "invoice_lines", "invoiced_cost", "estimated_cost", "retained_cost", "provenance"]

    def run():
        st.start_invoice_cost_stream(st.read_invoice_lines_stream(spark, arrived), m.dated_parcels, table,
                                     f"{workdir}/checkpoint").awaitTermination()
        return {tuple(r) for r in st.current_parcel_costs(spark, table).collect()}

    for part in parts:
        part.coalesce(1).write.mode("append").parquet(arrived)
        lines = RawTables(customer_orders=m.raw.customer_orders, parcels=m.raw.parcels,
                          carrier_invoices=spark.read.parquet(arrived))
        want = {tuple(r) for r in ProfitModel(lines).retained.select(*cols).collect()}
        assert run() == want
    import os
    os.remove(f"{workdir}/checkpoint/commits/2")  # stopped after writing, before it was noted
    if os.path.exists(f"{workdir}/checkpoint/commits/.2.crc"):
        os.remove(f"{workdir}/checkpoint/commits/.2.crc")
    assert run() == want
