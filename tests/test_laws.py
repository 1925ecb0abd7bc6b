"""Conservation laws the reports must keep, checked on the sf0.01 sample."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import data_root
from profitlens import jobs

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def test_bridges_close(spark, root):
    b = {(r["step"], r["label"]): r["value"] for r in jobs.country_revenue_bridge(spark, root).collect()}
    start = b[(0, "prior")]
    end = b[(10000, "current")]
    changes = sum(v for (step, _), v in b.items() if step not in (0, 10000))
    assert abs(start + changes - end) <= CENT
    p = {r["step"]: r["value"] for r in jobs.pnl_bridge(spark, root).collect()}
    assert sorted(p) == list(range(12))
    assert abs(sum(p[i] for i in range(11)) - p[11]) <= CENT


def test_members_and_rest_make_the_total(spark, root):
    rows = jobs.top_countries_with_rest(spark, root).collect()
    total = [r for r in rows if r["row_type"] == "total"][0]
    parts = [r for r in rows if r["row_type"] != "total"]
    for c in ("revenue", "goods", "gross_profit", "revenue_prior", "gross_profit_prior"):
        assert abs(sum(r[c] for r in parts) - total[c]) <= CENT
    assert all(r["rank"] <= 15 for r in rows if r["row_type"] == "country")


def test_detail_rows_sum_to_channel_and_total(spark, root):
    rows = jobs.profit_by_country_channel(spark, root).collect()
    total = [r for r in rows if r["level"] == "total"][0]
    channels = [r for r in rows if r["level"] == "channel"]
    for c in ("orders", "revenue", "gross_profit", "outbound"):
        assert abs(sum(r[c] for r in channels) - total[c]) <= CENT
        for ch in channels:
            detail = [r[c] for r in rows if r["level"] == "detail" and r["channel"] == ch["channel"]]
            assert abs(sum(detail) - ch[c]) <= CENT


def test_costs_are_conserved(spark, root):
    matched = jobs.match_invoice_lines(spark, root)
    retained = jobs.retained_parcel_cost(spark, root)
    invoiced = matched.where(F.col("parcel_id").isNotNull()).agg(F.sum("cost")).first()[0]
    assert retained.agg(F.sum("invoiced_cost")).first()[0] == invoiced
    rollup = jobs.order_cost_rollup(spark, root)
    orders = spark.read.parquet(f"{root}/customer_orders.parquet").select(F.col("id").alias("order_id"))
    items = spark.read.parquet(f"{root}/order_items.parquet").join(orders, "order_id", "left_semi")
    assert rollup.count() == orders.count()
    assert rollup.agg(F.sum("returns")).first()[0] == items.agg(
        F.sum("returns_and_refunds_cost_eur")).first()[0]
    assert rollup.agg(F.sum("units")).first()[0] == items.count()


def test_language_allocation_spreads_all_revenue(spark, root):
    alloc = jobs.language_revenue_allocation(spark, root).agg(F.sum("allocated_revenue")).first()[0]
    units = jobs.enrich_order_items(spark, root).where(F.col("order_id").isNotNull()) \
        .select("order_id").distinct()
    revenue = jobs.order_pnl(spark, root).join(units, "order_id", "left_semi") \
        .agg(F.sum("revenue")).first()[0]
    assert abs(Decimal(str(alloc)) - revenue) <= CENT


def test_losses_tie_out(spark, root):
    assert all(r["ok"] for r in jobs.loss_tie_out(spark, root).collect())
    shares = jobs.dominant_cost(spark, root).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
