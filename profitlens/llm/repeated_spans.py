"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from profitlens.llm.storage import saved, with_row_key
from profitlens.llm.text import BYTE_VALUES, frees_memory, mix, prefix_hashes, segments, span_hashes, utf8

#: Bytes of a string whose repetition counts.
LENGTH = 400
#: Rows that go to a Python worker at a time, as those of whole texts are large.
BATCH = 2000
#: Bits of a number that hold a place in a text; the bits above hold part of a hash.
PLACE_BITS = 40


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For every place, the least of the ``width`` values from there on."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes themselves, which confirm what equal polynomial hashes suggest."""
    view = memoryview(data)
    return np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in zip(start.tolist(), end.tolist())),
                       np.uint64, len(start))


def find_tiles(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` bytes that share an anchor, as one tile each.

    The anchor of a string is that of its inner spans whose hash is the smallest, so equal strings
    have equal anchors in equal places.  Returns for each tile its text's row, where it starts in
    the text, how many strings start in it, the hash of its anchor and a digest of all its bytes.
    """
    inner = length * 16 // 25
    width = length - inner + 1
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefix = prefix_hashes(BYTE_VALUES[data])
    at = np.arange(len(data) - inner + 1)
    spans = mix(span_hashes(prefix, at, at + inner))
    place = np.uint64((1 << PLACE_BITS) - 1)
    anchor = (_least_ahead((spans & ~place) | at.astype(np.uint64), width) & place).astype(np.int64)
    room = np.maximum(np.diff(starts) - length + 1, 0)  # strings that start in each text
    row = np.repeat(np.arange(len(room)), room)
    string = np.arange(len(row)) - np.repeat(np.cumsum(room) - room, room) + starts[row]
    anchor = anchor[string]
    new = np.ones(len(row), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    new = np.flatnonzero(new)
    count = np.diff(np.append(new, len(row)))
    first = string[new]
    return (row[new], first - starts[row[new]], count, spans[anchor[new]],
            _digests(data, first, first + count - 1 + length))


def _spread_copies(key: np.ndarray, value: np.ndarray, row: np.ndarray, start: np.ndarray,
                   count: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a block of texts has to send of its runs of strings: which runs, how many strings each
    then has, their keys, and whether they are known to repeat.

    Of runs with equal values all but the first are known to repeat and get keys of their own, so one
    row goes to where the key is looked for elsewhere.  Such runs are joined where they follow each
    other, as they do all along a text that repeats itself.
    """
    _, first, group, copies = np.unique(value, return_index=True, return_inverse=True, return_counts=True)
    at = np.arange(len(key), dtype=np.uint64)
    later = first[group] != at
    follows = np.zeros(len(key), bool)
    follows[1:] = later[1:] & later[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + count[:-1])
    sent = np.flatnonzero(~follows)
    joined = np.add.reduceat(count, sent) if len(sent) else count
    key = np.where(later, mix(key + mix(at + np.uint64(1))), key)
    return sent, joined, key[sent], copies[group[sent]] > 1


def _runs(starts: np.ndarray, counts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that strings cover which start in the given runs; overlapping ones are joined."""
    out: list[tuple[int, int]] = []
    order = np.argsort(starts, kind="stable")
    for start, end in zip(starts[order].tolist(), (starts + counts - 1 + length)[order].tolist()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _by_row(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))


def _run_arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    runs = batch.column("runs")
    for row in range(len(runs)):
        own = runs[row].values
        yield tuple(np.zeros(0, np.int64) if own is None else own.field(c).to_numpy() for c in (0, 1))


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """Runs of strings that also start elsewhere: ``row_key``, ``start`` of the first, ``count``."""
    @frees_memory
    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            for lo, hi, first, end in segments(starts, length - 1):
                row, start, count, anchor, tile = find_tiles(
                    data[first:end], np.clip(starts[lo:hi + 1], first, end) - first, length)
                sent, count, anchor, known = _spread_copies(anchor, tile, row, start, count)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row_key").take(pa.array(row[sent] + lo)),
                    pa.array(start[sent] + first - starts[lo]), pa.array(count),
                    pa.array(anchor.view(np.int64)), pa.array(tile[sent].view(np.int64)), pa.array(known)],
                    ["row_key", "start", "count", "anchor", "tile", "known"])

    @frees_memory
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            runs = list(_run_arrays(batch))
            for lo, hi, begin, end in segments(starts, length - 1):
                prefix = prefix_hashes(BYTE_VALUES[data[begin:end]])
                row, first, count = (np.concatenate(x) for x in zip(*(
                    (np.full(len(runs[r][0]), r), *runs[r]) for r in range(lo, hi))))
                first = first + starts[row] - begin  # runs may reach beyond this part of a long text
                last = np.minimum(first + count, end - begin - length + 1)
                first = np.maximum(first, 0)
                count = np.maximum(last - first, 0)
                place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.repeat(row, count)
                string = mix(span_hashes(prefix, place, place + length))
                digest = _digests(data[begin:end], place, place + length)
                sent, count, string, known = _spread_copies(
                    string, string ^ mix(digest), row, place, np.ones(len(place), np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row_key").take(pa.array(row[sent])),
                    pa.array(place[sent] + begin - starts[row[sent]]), pa.array(count),
                    pa.array(string.view(np.int64)), pa.array(digest[sent].view(np.int64)), pa.array(known)],
                    ["row_key", "start", "count", "string", "digest", "known"])

    found = docs.select("row_key", "text").mapInArrow(
        tiles, "row_key long, start long, count long, anchor long, tile long, known boolean")
    same, in_order = Window.partitionBy("anchor"), Window.partitionBy("anchor").orderBy("tile")
    sorted_tiles = saved(found.withColumns({
        "before": F.lag("tile").over(in_order) == F.col("tile"),
        "after": F.lead("tile").over(in_order) == F.col("tile"),
        "mixed": F.min("tile").over(same) != F.max("tile").over(same),
    }).where("mixed or before or after or known"), "tiles", BATCH)
    copies = sorted_tiles.where("before or after or known").select("row_key", "start", "count")

    # Tiles that differ but share an anchor may share strings; of equal tiles one is enough.
    unsure = _by_row(sorted_tiles.where("mixed and not coalesce(before, false)"))
    hashed = docs.select("row_key", "text").join(unsure, "row_key").mapInArrow(
        strings, "row_key long, start long, count long, string long, digest long, known boolean")
    equal = Window.partitionBy("string").orderBy("digest")
    single = hashed.withColumn("same", F.greatest(
        F.lag("digest").over(equal) == F.col("digest"), F.lead("digest").over(equal) == F.col("digest")))
    return copies.unionByName(single.where("known or same").select("row_key", "start", "count"))


def remove_repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Returns per document ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed stretches, start and
    end in bytes) and ``kept``, the remaining bytes joined.  All copies are removed, those within a
    document included, and overlapping ones count.  A null text is empty; shorter texts stay whole.
    Rows are told apart even where ``doc_id`` repeats or is null.  Other columns are ignored.

    Suffixes are compared by polynomial hashes of their first ``length`` bytes, confirmed by a digest
    of these bytes, and brought together by Spark's external merge sort.  Most are never sorted: neighbouring ones are first compared as
    tiles around a common anchor, and only where tiles are alike in part, string by string.
    """
    rows = with_row_key(docs.select("doc_id", "text"), "rows")
    runs = _by_row(saved(_repeated(rows, length), "repeated", BATCH))
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = utf8(batch.column("text"))
            spans, kept = [], []
            for row, (first, count) in enumerate(_run_arrays(batch)):
                text = data[starts[row]:starts[row + 1]].tobytes()
                own = _runs(first, count, length)
                spans.append([{"start": a, "end": b} for a, b in own])
                edges = [0, *(x for run in own for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(spans, spans_type),
                pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(runs, "row_key", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
