"""Documents rearranged so that a model learns to fill in what is missing in the middle."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from profitlens.llm.text import blocks, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Percentage of documents that are rearranged, and of those that start with their suffix.
RATE, SUFFIX_FIRST = 50, 80
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def token_ends(text: np.ndarray) -> np.ndarray:
    """Where tokens end: a run of other characters and the ASCII white space before it are one token,
    and so is white space at the end of the text."""
    if not len(text):
        return np.zeros(0, np.int64)
    white = WHITE[text]
    return np.append(np.flatnonzero(~white[:-1] & white[1:]) + 1, len(text))


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers below 2**32 that only the id and the seed decide."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def exchange(text: bytearray, start: int, middle: int) -> None:
    """Exchange the blocks before and after ``middle`` in place, from ``start`` to the end.

    Each is reversed, then both together.
    """
    both = np.frombuffer(text, np.uint8)[start:]
    for part in (both[:middle - start], both[middle - start:], both):
        part[:] = part[::-1].copy()


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """Mark the parts of ``text``, of which the middle is from byte ``first`` to ``second``, and move
    the suffix before the middle (``psm``) or before everything (``spm``)."""
    out = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = mark
    exchange(out, 0 if form == "spm" else len(PREFIX) + first, len(PREFIX + MIDDLE) + second)
    return out


def restore(output: bytes, form: str) -> bytearray:
    """The text that became ``output``: the blocks are exchanged again and the marks taken out."""
    out = bytearray(output)
    if form != "plain":
        start, moved = (0, PREFIX) if form == "spm" else (out.find(SUFFIX), MIDDLE)
        exchange(out, start, out.find(moved))
        for mark in (PREFIX, MIDDLE, SUFFIX):
            at = out.find(mark)
            del out[at:at + len(mark)]
    return out


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Move the middle of documents behind their prefix and suffix, each behind its mark.

    Of every 100 documents about ``rate`` are rearranged, and of those about ``suffix_first`` start with
    the suffix (``spm``), the others with the prefix (``psm``).  The seed and ``doc_id`` decide this and
    both cuts, which lie between tokens, so a rerun gives the same rows.  Returns ``doc_id``, ``n``
    (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and ``output``.  A text that
    is null, empty or holds a mark stays as it is (``plain``, lengths null); null becomes empty.  Rows
    that repeat a ``doc_id`` are cut alike, as are all without one.  Other columns are ignored.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            ids = batch.column("doc_id")
            for lo, hi in blocks(starts):
                rows = [_transformed(ids[i].as_py(), data[starts[i]:starts[i + 1]]) for i in range(lo, hi)]
                yield pa.RecordBatch.from_arrays([ids[lo:hi], *(
                    pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64()))),
                    pa.array([r[-1] for r in rows], pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    def _transformed(doc_id: int | None, data: np.ndarray) -> tuple:
        ends, text = token_ends(data), data.tobytes()
        h1, h2, h3, h4 = draws(doc_id, seed)
        if not text or h3 % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return len(ends), "plain", None, None, text
        cuts = np.insert(ends, 0, 0)
        first, second = (int(cuts[i]) for i in sorted((h1 % len(cuts), h2 % len(cuts))))
        form = "spm" if h4 % 100 < suffix_first else "psm"
        return (len(ends), form, _characters(data[:first]), _characters(data[first:second]),
                bytes(rearrange(text, first, second, form)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        transform, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(transformed: DataFrame) -> DataFrame:
    """Replace ``output`` by ``text``, rebuilt from it and ``form``; other columns stay."""
    plain = transformed.drop("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("output"))
            forms = batch.column("form").to_pylist()
            texts = [bytes(restore(data[a:b].tobytes(), form))
                     for a, b, form in zip(starts[:-1].tolist(), starts[1:].tolist(), forms)]
            columns = {n: batch.column(n) for n in batch.schema.names if n != "output"}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.binary()).cast(pa.string())})

    return plain.mapInArrow(rebuild, plain.withColumn("text", plain["output"]).drop("output").schema)
