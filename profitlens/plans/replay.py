"""End-to-end loss replay, compared with a saved earlier result.

The replay runs the whole chain over all orders (matching, retained cost,
order margins, peer medians, tipping cost) and summarises the losses by cause.
:func:`run_and_compare` writes a run's result as JSON next to its comparison
with a saved earlier result (counts exact, money within one cent) and reports
pass or fail; everything goes through Spark's writers, so ``work`` may be any
shared file system.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions.columns import MONEY
from profitlens.functions.frames import side_by_side
from profitlens.operators.losses import peer_cost_medians, tipping_cost
from profitlens.plans.model import ProfitModel

MONEY_TOLERANCE = 0.01
COUNT_FIELDS = ("orders",)
MONEY_FIELDS = ("loss", "gross_profit_total")


def loss_replay(model: ProfitModel) -> DataFrame:
    """One row per tipping-cost cause plus 'all': losing orders, loss and share."""
    pnl = model.pnl_checkpointed
    tip = tipping_cost(pnl, peer_cost_medians(pnl))
    by_cause = tip.groupBy("cause").agg(F.count(F.lit(1)).alias("orders"),
                                        F.sum("gross_profit").cast(MONEY).alias("loss"))
    total_gp = pnl.agg(F.coalesce(F.sum("gross_profit"), F.lit(0)).cast(MONEY).alias("gp"))
    everything = by_cause.agg(F.sum("orders").alias("orders"),
                              F.coalesce(F.sum("loss"), F.lit(0)).cast(MONEY).alias("loss"))
    all_row = side_by_side(everything, total_gp).select(
        F.lit("all").alias("cause"), F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "loss", F.col("gp").alias("gross_profit_total"))
    rows = by_cause.select("cause", F.col("orders").cast("bigint"), "loss",
                           F.lit(None).cast(MONEY).alias("gross_profit_total")).unionByName(all_row)
    # At most ten rows: nine causes and 'all'.
    losing = F.max(F.when(F.col("cause") == "all", F.col("orders"))).over(Window.partitionBy())
    return rows.select("cause", "orders", "loss", F.try_divide(F.col("orders").cast("double"), losing).alias("share"),
                       "gross_profit_total")


RESULT_SCHEMA = ("cause string, orders bigint, loss decimal(18,4), share double, "
                 "gross_profit_total decimal(18,4)")


def compare_with_saved(result: DataFrame, saved: DataFrame) -> DataFrame:
    """One check per (cause, field): counts must be equal, money within one cent.

    Both sides hold one row per cause, so the full outer join is tiny; a cause
    present on one side only fails its checks.
    """
    fields = [(f, True) for f in COUNT_FIELDS] + [(f, False) for f in MONEY_FIELDS]
    a = result.select("cause", *[F.col(f).cast("double").alias(f"a_{f}") for f, _ in fields])
    e = saved.select("cause", *[F.col(f).cast("double").alias(f"e_{f}") for f, _ in fields])
    j = a.join(e, "cause", "full_outer")
    checks = []
    for f, exact in fields:
        act, exp = F.col(f"a_{f}"), F.col(f"e_{f}")
        ok = (act == exp) if exact else (F.abs(act - exp) <= MONEY_TOLERANCE + 1e-9)
        checks.append(F.struct(
            F.lit(f).alias("field"), act.alias("actual"), exp.alias("expected"),
            F.coalesce(ok, F.lit(False)).alias("ok"),
            (act.isNull() & exp.isNull()).alias("_skip")))
    return (j.select("cause", F.explode(F.array(*checks)).alias("c"))
            .where(~F.col("c._skip"))
            .select("cause", "c.field", "c.actual", "c.expected", "c.ok"))


def run_and_compare(result: DataFrame, work: str, run_id: str) -> bool:
    """Write this run's result and, when an earlier result was saved under ``work``,
    the comparison with it, both as JSON under ``work/runs/<run_id>``.

    The first run saves its result as the one later runs compare with.  Returns
    True when every check passes (or when there was nothing to compare with).
    """
    spark = result.sparkSession
    run = f"{work}/runs/{run_id}"
    result.coalesce(1).write.mode("errorifexists").json(f"{run}/result")
    try:
        saved = spark.read.schema(RESULT_SCHEMA).json(f"{work}/saved")
        saved.limit(1).count()
    except AnalysisException:
        result.coalesce(1).write.mode("errorifexists").json(f"{work}/saved")
        return True
    checks = compare_with_saved(result, saved)
    checks.coalesce(1).write.mode("errorifexists").json(f"{run}/checks")
    return checks.where(~F.col("ok")).limit(1).count() == 0
