"""Exact search for the vectors with the highest inner products, by tiles of queries and shards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.storage import with_row_key

#: Components are multiplied by this and rounded down before vectors are compared.
SCALE = 256
#: Components that one shard holds, which bounds a task's memory.
SHARD_VALUES = 1 << 26
#: Queries and candidates whose products are taken at a time.
TILE = (1024, 8192)
#: Lists that are merged at a time.
FAN_IN = 16
#: Whole numbers up to this are exact as doubles.
EXACT = 2.0 ** 53


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of vectors scaled to whole numbers, exact at any size."""
    queries, candidates = (np.floor(SCALE * x.astype(np.float64)) for x in (queries, candidates))
    bound = math.prod(np.linalg.norm(x, axis=1).max(initial=0) for x in (queries, candidates))
    if bound < EXACT:
        return queries @ candidates.T
    exact = np.vectorize(int, otypes=[object])
    return exact(queries) @ exact(candidates).T


def ranked(row: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's ``k`` highest scores, row by row, the smallest ``tie`` first of equals."""
    order = np.lexsort((tie, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def _selected(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all scores as high as their row's ``k``-th highest."""
    if scores.shape[1] <= k:
        return tuple(x.ravel() for x in np.indices(scores.shape))
    return np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])


class Shard:
    """Candidates that queries are compared with: their keys, ids and vectors."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def best(self, keys: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Row, id and score of each query's ``k`` best candidates other than itself."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        own = np.where(self.keys[at] == keys, self.order[at], -1) if len(self.keys) else keys
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for lo in range(0, len(self.ids), TILE[1]):
            scores = products(vectors, self.vectors[lo:lo + TILE[1]])
            row = np.flatnonzero((own >= lo) & (own < lo + scores.shape[1]))
            scores[row, own[row] - lo] = -math.inf
            row, column = _selected(scores, k)
            score, ids = scores[row, column], self.ids[lo + column]
            few = ranked(row, score, ids, k)
            few = few[score[few] > -math.inf]
            found.append((row[few], ids[few], score[few]))
        row, ids, score = (np.concatenate(x) for x in zip(*found))
        few = ranked(row, score, ids, k)
        return row[few], ids[few], score[few]


def _grid(rows: int, queries: int, values: int, tasks: int) -> tuple[int, int]:
    """Shards of candidates and groups of queries.

    Every shard gets a copy of all queries and every group of queries a copy of all candidates.  Of
    the grids with a tile for each task, this one moves the fewest rows, unless memory asks for more
    shards.
    """
    balanced = round(math.sqrt(tasks * rows / max(1, queries)))
    shards = max(1, min(tasks, balanced), math.ceil(values / SHARD_VALUES))
    return shards, math.ceil(tasks / shards)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other rows with the highest inner products for every row that ``is_query`` selects.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``, whose components are scaled by
    ``SCALE`` and rounded down.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller ``vec_id``, and a query has fewer rows where there are fewer candidates.  Rows
    take no part whose id or vector is null or whose vector holds a null or non-finite component.  A
    vector that is shorter than another counts as ending in zeros.  Rows that repeat a ``vec_id`` are
    candidates for each other and are answered one by one.  Scores beyond 64 bits are cut to them.
    Other columns are ignored.

    Candidates and queries meet in tiles, one per task: a task keeps its shard of candidates, reads
    its queries in blocks, and selects the best of each product of matrices.  The lists of a query
    are then merged as a tree, so no task ever holds all of them.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = with_row_key(vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asked")), "vectors")
    n, asked, values, width = rows.agg(
        F.count("*"), F.count_if("asked"), F.sum(F.size("embedding")), F.max(F.size("embedding"))).first()
    shards, groups = _grid(n, asked, values or 0, spark.sparkContext.defaultParallelism)

    place = F.xxhash64("row_key")
    every_group = F.sequence(F.lit(0), F.lit(groups - 1))
    every_shard = F.sequence(F.lit(0), F.lit(shards - 1))
    candidates = rows.withColumn("asked", F.lit(False)).select(
        "*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), F.explode(every_group).alias("group"))
    queries = rows.where("asked").select(
        "*", F.explode(every_shard).alias("shard"), F.pmod(place, F.lit(groups)).cast("int").alias("group"))
    tiles = candidates.unionByName(queries).repartitionById(
        shards * groups, F.col("shard") * groups + F.col("group")).sortWithinPartitions("asked")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: list[tuple[np.ndarray, ...]] = []
        shard = None
        for batch in batches:
            first = len(batch) - batch.column("asked").true_count
            keys, ids = (batch.column(c).to_numpy() for c in ("row_key", "vec_id"))
            components = _matrix(batch.column("embedding"), width)
            if first:
                own.append((keys[:first], ids[:first], components[:first]))
            if first < len(batch) and shard is None:
                shard = Shard(*(np.concatenate(x) for x in zip(*own))) if own else None
                own.clear()
            for lo in range(first, len(batch) if shard else first, TILE[0]):
                block = slice(lo, lo + TILE[0])
                row, found, score = shard.best(keys[block], components[block], k)
                limits = np.iinfo(np.int64)
                exact = [min(max(int(s), limits.min + 1), limits.max) for s in score.tolist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[block][row]), pa.array(ids[block][row]), batch.column("shard")[0:1].take(
                        pa.array(np.zeros(len(row), np.int64))), pa.array(found), pa.array(exact, pa.int64())],
                    ["row_key", "query_id", "shard", "vec_id", "score"])

    lists = tiles.mapInArrow(compare, "row_key long, query_id long, shard int, vec_id long, score long")
    top = F.struct((-F.col("score")).alias("order"), "vec_id")
    level = lists.groupBy("row_key", "query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
        F.slice(F.array_sort(F.collect_list(top)), 1, k).alias("top"))
    while (shards := math.ceil(shards / FAN_IN)) > 1:
        level = level.groupBy("row_key", "query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
    return level.select("query_id", F.posexplode("top").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.order")).alias("score"))
