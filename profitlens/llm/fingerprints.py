"""Fingerprints of documents from polynomial hashes of their spans."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from profitlens.llm.text import BYTE_VALUES, frees_memory, mix, prefix_hashes, span_hashes

#: Bytes in a span.
SPAN = 8
#: Spans that a fingerprint keeps.
KEPT = 64


class SpanTable:
    """Prefix hashes of a text, which answer whether any two spans are equal in constant time."""

    def __init__(self, text: bytes):
        self.text, self.size = text, len(text)
        self.prefix = prefix_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)])

    def hashes(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return span_hashes(self.prefix, np.atleast_1d(start), np.atleast_1d(end))

    def common_extension(self, start: int, other: SpanTable, other_start: int) -> int:
        """How many bytes agree from ``start`` here and ``other_start`` there, by binary search.

        Equal hashes are confirmed by the bytes; where they deceive, the bytes are compared."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.hashes(start, start + middle) == other.hashes(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        mine, its = self.text[start:start + low], other.text[other_start:other_start + low]
        return low if mine == its else next(i for i, (a, b) in enumerate(zip(mine, its)) if a != b)


def fingerprint(text: str | SpanTable, span: int = SPAN, kept: int = KEPT) -> np.ndarray:
    """The hash of the whole text, then the smallest hashes of its spans, ascending.

    The second, third and later occurrence of a span have hashes of their own, so what a text repeats
    has its full weight."""
    table = text if isinstance(text, SpanTable) else SpanTable(text.encode())
    starts = np.arange(max(1, table.size - span + 1))
    hashes = np.sort((mix(table.hashes(starts, np.minimum(starts + span, table.size))) >> np.uint64(32))
                     .astype(np.uint32))
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    earlier = starts - np.repeat(new, np.diff(np.append(new, len(hashes))))
    again = np.flatnonzero(earlier)
    hashes[again] = mix(hashes[again] + (earlier[again].astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
    few = hashes if len(hashes) <= 4 * kept else np.partition(hashes, 4 * kept)[:4 * kept]
    smallest = np.unique(few)
    if len(smallest) < kept and len(few) < len(hashes):
        smallest = np.unique(hashes)
    whole = np.array([xxh3_64_intdigest(table.text) >> 32])
    return np.concatenate([whole, smallest[:kept]]).astype(">u4")


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """The share of their spans that two texts have in common, estimated from their fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    both = np.union1d(a[1:], b[1:])[:kept]
    shared = np.isin(both, a[1:]) & np.isin(both, b[1:])
    overlap = shared.mean()
    return float(2 * overlap / (1 + overlap))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ``doc_id``, each range sorted and followed by the next one's first row.

    Adds ``range``, and ``own``, false for the row that only follows; after the last document the
    first one follows.  Each range starts with an id that exists, the first at or above a quantile that
    is only known approximately, and each partition is read in order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    near = np.unique(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))

    @F.pandas_udf("int")
    def stretch(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(near, doc_id.to_numpy(float), "right"))

    firsts = ids.where("doc_id is not null").groupBy(stretch("doc_id")).agg(F.min("doc_id").alias("first"))
    limits = np.array(sorted(r["first"] for r in firsts.collect()), np.int64)

    @F.pandas_udf("array<int>")
    def places(known: pd.Series) -> pd.Series:
        known = known.to_numpy(np.int64)
        own = np.maximum(np.searchsorted(limits, known, "right") - 1, 0)
        first = limits[own] == known if len(limits) else np.zeros(len(own), bool)
        before = np.where(own > 0, own - 1, len(limits) - 1)
        return pd.Series([[o, b] if f else [o] for o, b, f in zip(own, before, first)])

    # Without nulls, which would turn the others into doubles.
    known = F.coalesce("doc_id", F.lit(int(limits[0]) if len(limits) else 0))
    rows = docs.select("doc_id", "text", F.posexplode(places(known)).alias("follows", "range"))
    rows = rows.withColumn("own", F.col("follows") == 0).drop("follows")
    return rows.repartitionByRange(parts, "range").sortWithinPartitions("range", F.desc("own"), "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and its edit that ends like the next document begins.

    In the edited text the last quarter of the code points is replaced by the first as many of the
    document with the next ``doc_id``, or by all of a shorter one.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, two likenesses from 0 to 1,
    ``near_edited`` and ``near_next``, and ``same_start``, the bytes up to which the edit agrees.  A null text is empty; rows that repeat a ``doc_id`` follow
    each other by text; null ids come first.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for place, doc_id, text, own in zip(*(batch.column(c).to_pylist() for c in (
                    "range", "doc_id", "text", "own"))):
                text = text or ""
                table = SpanTable(text.encode())
                now = (place, doc_id, text, fingerprint(table), own, table)
                if before and before[0] == place and before[4]:
                    rows.append(_compare(before, now))
                before = now
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("same_start", pa.int64())])
    return with_next(docs).mapInArrow(pairs, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double, same_start long")).withColumn(
        "doc_id", F.col("doc_id").cast(kind))


def _compare(row: tuple, following: tuple) -> dict:
    _, doc_id, text, own, _, table = row
    cut = len(text) // 4
    edited = text[:len(text) - cut] + following[2][:cut]
    after = SpanTable(edited.encode()) if edited != text else table
    changed = fingerprint(after) if edited != text else own
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
            "near_edited": likeness(own, changed), "near_next": likeness(own, following[3]),
            "same_start": table.common_extension(0, after, 0)}
