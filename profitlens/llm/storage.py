"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.session import checkpoint_root

#: A key that holds more than one row in this many is joined by broadcast.
HOT_SHARE = 1000
#: Words of 64 bits in the bitmap that leaves out rows before a join.
BITMAP_WORDS = 1 << 18
#: Spark's setting to remove the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the rows that go to a Python worker at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return a frame that reads it.

    Later passes prune its columns, and a lost executor costs a re-read instead of a rerun.  What was
    shuffled on the way is removed from the executors' disks, as nothing reads it again.  The files are
    compressed by Zstandard, since texts and ids take much less room than with Spark's usual codec.
    ``batch_rows`` limits the rows that Python workers get at a time, for rows so large that Spark's
    usual batches would fill an executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    own = {CLEAN_UP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: conf.get(key) for key in own}
    for key, value in own.items():
        conf.set(key, value)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` with ``row_key``, a number that no two rows share and every later pass sees alike."""
    return saved(df.withColumn("row_key", F.monotonically_increasing_id()), name)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key``, however skewed the key.

    ``size`` is the column of ``groups`` that counts the rows of each key and ``total`` their sum.
    At most ``HOT_SHARE`` keys can hold more than ``total / HOT_SHARE`` rows each, so these few are
    broadcast and their rows never shuffled; the others join by key.
    """
    hot = F.broadcast(groups.where(F.col(size) * HOT_SHARE > total))
    cold = groups.where(F.col(size) * HOT_SHARE <= total)
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(cold, key))


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``wanted``, and few others, without shuffling them.

    A join that follows then moves little.  The keys of ``wanted`` are hashed into a bitmap of at most
    ``BITMAP_WORDS`` rows, which is what is broadcast.  The more keys there are, the more other rows
    pass; no match is ever lost.
    """
    def place(column: str):
        return F.pmod(F.xxhash64(column), F.lit(64 * BITMAP_WORDS))

    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    bitmap = wanted.groupBy(F.floor(place(key) / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(bitmap), (F.floor(place(key) / 64) == F.col("word")) & (
        F.col("bits").bitwiseAND(bit) != 0), "left_semi")
