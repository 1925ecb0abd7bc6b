"""Every job runs on raw tables that hold no rows at all."""

import os

from frames import rows_of
from profitlens import jobs
from profitlens.__main__ import job_names
from profitlens.sources.tables import RAW_TABLES


def test_every_job_runs_on_empty_tables(spark, workdir):
    for t in RAW_TABLES:
        rows_of(spark, t, []).write.parquet(os.path.join(workdir, f"{t}.parquet"))
    failures = []
    for name in job_names():
        try:
            getattr(jobs, name)(spark, workdir).write.format("noop").mode("overwrite").save()
        except Exception as e:
            failures.append(f"{name}: {type(e).__name__}: {str(e)[:200]}")
    assert not failures, "\n".join(failures)
