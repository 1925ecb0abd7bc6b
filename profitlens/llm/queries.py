"""The operators of this package over whole tables, with the parameters used in production.

Each function takes the session and the folder of the tables, and returns one row per document,
page or piece with ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlens.llm import (exact_dedup, fill_in_middle, filter_audit, fingerprints, language_id,
                            near_duplicates, packing, piece_encoding, repeated_spans, secret_scan,
                            sharding, url_filter, vector_search)
from profitlens.llm.storage import saved

SHARDS = 8
ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those whose texts are equal but for white space."""
    return exact_dedup.deduplicate(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word sequences."""
    return near_duplicates.group_near_duplicates(documents(spark, root))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold secrets."""
    found = secret_scan.find_secrets(documents(spark, root))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select(
        "doc_id", *counts,
        F.sha2(secret_scan.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """A random order of all documents in eight shards, and their shard if there were nine."""
    mixed = sharding.shuffle_into_shards(documents(spark, root), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return mixed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.piece_crc32(packing.cut_into_pieces(documents(spark, root)))
    return packing.pack(saved(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, root).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(docs.where("not held_out"))
    return model.predict(docs.select("doc_id", "held_out", "text")).drop("text")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    encoded = piece_encoding.encode_documents(documents(spark, root))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edit and to the next document."""
    return fingerprints.fingerprint_documents(documents(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' URLs are allowed."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS).drop("url")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    cut = repeated_spans.remove_repeated_spans(documents(spark, root))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove per language, at every step of every order."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_audit.audit_filters(documents(spark, root), labels)


def middles_moved(spark: SparkSession, root: str) -> DataFrame:
    """Half of all documents with their middle moved to the end, and the texts rebuilt from them."""
    moved = fill_in_middle.fill_in_middle(documents(spark, root))
    digests = moved.withColumn("output_sha256", F.sha2("output", 256))
    return fill_in_middle.restore_texts(digests).withColumn(
        "restored_sha256", F.sha2("text", 256)).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best other vectors for every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)
