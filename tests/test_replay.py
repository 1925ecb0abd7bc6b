"""The loss replay's comparison with a saved result (rows here are made up for the test)."""

from decimal import Decimal

from profitlens.plans.replay import RESULT_SCHEMA, compare_with_saved, run_and_compare


def _result(spark, rows):
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def test_counts_exact_and_money_within_a_cent(spark):
    saved = _result(spark, [("goods", 3, Decimal("-10.0000"), 0.5, None),
                            ("all", 6, Decimal("-20.0000"), 1.0, Decimal("100.0000"))])
    same = _result(spark, [("goods", 3, Decimal("-10.0100"), 0.5, None),
                           ("all", 6, Decimal("-20.0000"), 1.0, Decimal("100.0000"))])
    off = _result(spark, [("goods", 4, Decimal("-10.0200"), 0.5, None),
                          ("all", 6, Decimal("-20.0000"), 1.0, Decimal("100.0000")),
                          ("structural", 1, Decimal("-1.0000"), 0.1, None)])
    assert all(r["ok"] for r in compare_with_saved(same, saved).collect())
    bad = {(r["cause"], r["field"]) for r in compare_with_saved(off, saved).collect()
           if not r["ok"]}
    assert bad == {("goods", "orders"), ("goods", "loss"), ("structural", "orders"),
                   ("structural", "loss")}


def test_first_run_saves_then_later_runs_compare(spark, workdir):
    first = _result(spark, [("all", 2, Decimal("-5.0000"), 1.0, Decimal("9.0000"))])
    changed = _result(spark, [("all", 3, Decimal("-5.0000"), 1.0, Decimal("9.0000"))])
    assert run_and_compare(first, workdir, "r1")
    assert run_and_compare(first, workdir, "r2")
    assert not run_and_compare(changed, workdir, "r3")
    checks = spark.read.json(f"{workdir}/runs/r3/checks")
    assert checks.where("not ok").count() == 1
