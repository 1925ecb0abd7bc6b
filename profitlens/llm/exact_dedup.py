"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm.storage import join_groups, saved


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space; null counts as empty."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.unhex(F.sha2(bare, 256))


class DigestIndex:
    """Digests of all texts kept so far, as a table bucketed and sorted by digest.

    A delivery is reduced to one row per digest before anything is shuffled by it, the digests that
    the index lacks are found by a sort-merge anti-join, which reads the index bucket by bucket
    without a shuffle, and are appended.  The table lives in the session's warehouse.
    """

    def __init__(self, spark: SparkSession, table: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.table = table or f"text_digests_{uuid.uuid4().hex}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _append(self, rows: DataFrame) -> None:
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .mode("append").saveAsTable(self.table))

    def add(self, docs: DataFrame) -> DataFrame:
        """Decide which documents of a delivery stay, and add those to the index.

        Of equal texts the row with the most code points stays, then the smallest ``doc_id``; a text
        that an earlier delivery brought keeps the earlier row.  Returns one row per input row:
        ``doc_id``, ``keep_id`` (the row that stays), ``group_size`` (equal rows in this delivery),
        ``kept`` and ``digest``.  Null and blank texts are equal to each other.  Of rows that repeat
        a ``doc_id`` with an equal text, all carry the same decision.  Other columns are ignored.
        """
        rows = saved(docs.select(
            "doc_id", text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")), "digests")
        groups = saved(rows.groupBy("digest").agg(
            F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id"))["doc_id"].alias("keep_id"),
            F.count("*").alias("group_size")), "digest-groups")
        if not self.spark.catalog.tableExists(self.table):
            self._append(groups.limit(0))
        self._append(groups.join(self.spark.table(self.table).hint("merge"), "digest", "left_anti"))
        groups = groups.drop("keep_id").join(self.spark.table(self.table).hint("merge"), "digest")
        decided = join_groups(rows, groups, "digest", "group_size", rows.count())
        return decided.select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def deduplicate(docs: DataFrame) -> DataFrame:
    """Decisions for one corpus against a new, empty index; see :meth:`DigestIndex.add`."""
    return DigestIndex(docs.sparkSession).add(docs)
