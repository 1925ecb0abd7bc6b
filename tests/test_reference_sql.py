"""Every job that has DuckDB reference SQL returns the same rows as that SQL.

The SQL restates each job's rule over the raw tables; both run on the smallest
sample and on the copy with nulls, padding, repeated rows and repeated keys.
"""

import decimal
import math

import duckdb
import pytest

from frames import data_root
from profitlens import jobs
from profitlens.reference_sql import all_queries
from profitlens.sources.tables import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted(([_norm(x) for x in r] for r in rows),
                  key=lambda r: [(x is None, str(x)) for x in r])


def _same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float)
                          and abs(x - y) <= 1e-6 * max(1.0, abs(x))) for x, y in zip(a, b))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    root = f"{data_root()}/{request.param}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_job_matches_reference_sql(spark, sample, name):
    root, con = sample
    df = getattr(jobs, name)(spark, root)
    res = con.execute(all_queries()[name])
    assert df.columns == [d[0] for d in res.description]
    got, want = _rows(df.collect()), _rows(res.fetchall())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, bad[:3]
