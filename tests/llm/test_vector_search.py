"""The best vectors equal those of a search over all pairs."""

import math
import random

import pytest

from corpora import frame
from profitlens.llm import vector_search
from profitlens.llm.vector_search import search


def brute_force(rows, k, step):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    want = []
    for at, (i, q) in enumerate(whole):
        if i % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, c)), j)
                            for other, (j, c) in enumerate(whole) if other != at)
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(want)


def found(spark, rows, k=5, step=3):
    df = frame(spark, rows, "vec_id long, embedding array<double>")
    return sorted(map(tuple, search(df, df.vec_id % step == 0, k).collect()))


@pytest.mark.parametrize("tile", [(1024, 8192), (3, 7)])
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE", tile)
    rng = random.Random(tile[0])
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(150)]
    rows += [(200 + i, [0.25] * 8) for i in range(40)]  # ties
    rows += [(300, None), (303, [0.1, None]), (306, [math.nan] * 8), (309, [math.inf] * 8), (None, [0.5] * 8),
             (312, []), (315, [0.7, -0.2]), (3, [0.9] * 8)]
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(rows, 5, 3)


def test_many_shards_are_merged(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 8)
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(70)]
    assert found(spark, rows) == brute_force(rows, 5, 3)


def test_few_rows_and_large_values(spark):
    assert found(spark, []) == []
    assert found(spark, [(3, [1.0])]) == []
    assert found(spark, [(3, [1.0]), (4, [2.0])]) == [(3, 1, 4, 131072)]
    large = [(3, [1e6 + 0.3, 3e5]), (4, [1e6 + 0.5, 7.0]), (5, [1e6 + 0.6, 6.9]), (6, [-1e6, 1.0])]
    assert found(spark, large) == brute_force(large, 5, 3)


def test_extra_columns_with_clashing_names(spark):
    df = frame(spark, [(0, [1.0], 7, 8), (1, [2.0], 7, 8)],
               "vec_id long, embedding array<float>, row_key long, score long")
    assert [tuple(r) for r in search(df, df.vec_id == 0).collect()] == [(0, 1, 1, 131072)]
