"""The command line runs a job and writes its result."""

import os

from frames import data_root
from profitlens.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "order_pnl" in names and "loss_analysis_replay" in names
    assert "run_loss_replay" not in names and len(names) >= 78


def test_runs_a_job_to_csv(spark, workdir):
    out = os.path.join(workdir, "pnl_by_channel")
    assert main(["profit_by_country_channel", f"{data_root()}/sf0.001", out,
                 "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.count() > 0 and "margin_rate" in back.columns
