"""Shuffled shards of a corpus that does not fit into one machine's memory."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text in a bucket, which one task shuffles in memory.
BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with ``key`` is the highest.

    Only the key and the number of shards decide, and with one more shard a row either stays or goes
    to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key), F.lit(s).alias("shard"))
             for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``shard`` and ``slot``, the place in the shard, in a random order that ``seed`` fixes.

    The first pass scatters the rows of every shard by a seeded hash over buckets of about
    ``bucket_bytes``; the second orders each bucket by a Fisher-Yates shuffle.  The buckets of a
    shard follow each other, so slots have no gaps.  The bucket hash covers the text as well, so
    rows that repeat a ``doc_id`` share its shard but not one bucket.  Null ids and texts count as
    values of their own; columns named like the added ones are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    total = docs.select(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    rows = docs.drop("shard", "slot").withColumns({
        "shard": shard_of(F.col("doc_id"), shards, seed),
        "_bucket": F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "doc_id", "text"), F.lit(buckets)),
    })
    before = (Window.partitionBy("shard").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy("shard", "_bucket").count()  # one row per bucket
    starts = counts.select("shard", "_bucket", F.coalesce(
        F.sum("count").over(before), F.lit(0)).alias("slot"))
    placed = rows.join(starts, ["shard", "_bucket"]).select(*rows.columns, "slot")

    def fisher_yates(key: tuple, bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["doc_id", "text"], kind="stable", ignore_index=True)
        order = np.arange(len(bucket))
        np.random.default_rng([seed, *map(int, key)]).shuffle(order)
        mixed = bucket.iloc[order]
        return mixed.assign(slot=mixed["slot"] + np.arange(len(bucket)))

    return (placed.groupBy("shard", "_bucket").applyInPandas(fisher_yates, placed.schema)
            .drop("_bucket"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard into a folder of its own below ``path``, in slot order within each file."""
    (shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
