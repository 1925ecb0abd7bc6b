"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
input tables.  :func:`run` writes what a stage returns and reads it again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm import exact_dedup, language_id, near_duplicates, packing, secret_scan
from profitlens.llm.storage import saved, with_row_key

#: Documents whose likeliest language has a smaller probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled ones have."""
    labelled = language_id.fit(docs).predict(docs, reject_foreign=True)
    return labelled.where(F.col("score") >= LEAST_LANGUAGE_SCORE).select(docs.columns)


def _choose(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` returns, told apart even where ``doc_id`` repeats or is null.

    ``decide`` sees a ``doc_id`` that is unique and sorts like the real one.
    """
    rows = with_row_key(docs, "rows")
    kept = decide(rows.withColumn("doc_id", F.struct("doc_id", "row_key"))).select("doc_id.row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    return _choose(docs, lambda rows: exact_dedup.deduplicate(rows).where("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _choose(docs, lambda rows: near_duplicates.group_near_duplicates(rows).where(
        "doc_id = component_id"))


def masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    text = secret_scan.mask_spans(F.col("text"), F.col("spans"))
    masked = secret_scan.find_secrets(docs).withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 2048 tokens."""
    return packing.pack(saved(packing.cut_into_pieces(docs), "pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("near-duplicates", distinct_contents),
    ("secret scan", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
