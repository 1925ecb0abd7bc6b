"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.storage import saved
from profitlens.llm.text import blocks, frees_memory, utf8
from profitlens.llm.vocabulary import WORD_BLOCK_BYTES, spread, vocabulary_file, word_runs

CAPACITY = 2048
#: Equal-cardinality groups that the lengths of large pieces are rounded up to.
GROUPS = 40
#: Words whose ids a task keeps.
CACHED_WORDS = 1_000_000

ASCII = np.arange(256)
LETTER = np.isin(ASCII, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: An apostrophe may belong to the letters after it.
MARK = np.isin(ASCII, list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
#: Small letters for A-Z, and a space for a line feed.
SMALL = np.where((ASCII >= 65) & (ASCII <= 90), ASCII + 32, ASCII).astype(np.uint8)
SMALL[10] = 32


class WordEncoder:
    """Ids of single words, the same as the tokenizer gives them within a text.

    The tokenizer drops white space and never joins what stands on either side of it.  Words met before
    are kept as Arrow and numpy arrays, which take much less memory than Python objects.
    """

    def __init__(self, model: bytes):
        # Tasks already share the cores, and threads of its own would each hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, "<u4")  # of all known words, one after the other
        self.ends = np.zeros(1, np.int64)  # where each word's ids end; 0 comes first

    def _tokenise(self, lines: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        return [np.zeros(0, "<u4"), *(np.array(x.ids, "<u4") for x in found)]

    def _learn(self, words: pa.Array) -> None:
        parts = words.to_pylist()
        # Some letters become a letter and a mark when the tokenizer composes characters.
        alone = np.array([normalize("NFC", p.lower()).isalpha() for p in parts], bool)
        plain = [p for p, a in zip(parts, alone) if a]
        # Each is one word to the tokenizer, and ends with a token that says so.
        ids = np.concatenate(self._tokenise([" ".join(plain[i:i + 200]) for i in range(0, len(plain), 200)]))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(plain):
            raise ValueError("the tokenizer splits words of letters alone")
        others = self._tokenise([p for p, a in zip(parts, alone) if not a])
        self.known = pa.concat_arrays([
            self.known, words.filter(pa.array(alone)), words.filter(pa.array(~alone))])
        later = len(ids) + np.cumsum([len(x) for x in others[1:]], dtype=np.int64)
        self.ends = np.concatenate([self.ends, len(self.ids) + ends, len(self.ids) + later])
        self.ids = np.concatenate([self.ids, ids, *others])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start."""
        words, codes, starts = word_runs(loosened(texts))
        new = words.filter(pc.is_null(pc.index_in(words, self.known)))
        if len(self.known) + len(new) > CACHED_WORDS:
            self._forget()
            new = words
        if len(new):
            self._learn(new)
        place = pc.index_in(words, self.known).to_numpy()[codes]
        length = np.diff(self.ends)[place]
        return spread(self.ids, self.ends[place], length), np.concatenate([[0], np.cumsum(length)])[starts]


def loosened(texts: pa.Array) -> pa.Array:
    """Texts in small ASCII letters, with a space between each letter and a mark after it.

    The tokenizer sees no difference, and far fewer distinct words are left.
    """
    data, starts = utf8(texts)
    cuts = np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1
    spaced = np.insert(SMALL[data], cuts, ord(" "))
    starts = starts + np.searchsorted(cuts, starts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts), pa.py_buffer(spaced))


def cut_into_pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0,
                    model: bytes | None = None) -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit ids).
    Null and empty texts have ``end_id`` alone.  Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or vocabulary_file("word_bpe_49k.json"))

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            texts, docs = batch.column("text"), batch.column("doc_id")
            for lo, hi in blocks(utf8(texts)[1], WORD_BLOCK_BYTES):
                ids, starts = encoder.encode(texts[lo:hi])
                rows, pieces, first, raw = [], [], [], []
                for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), capacity)):
                        rows.append(lo + row)
                        pieces.append(piece)
                        first.append(at)
                        raw.append(own[at:at + capacity].tobytes())
                yield pa.RecordBatch.from_arrays([
                    docs.take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(first, pa.int64()),
                    pa.array([len(x) // 4 for x in raw], pa.int64()), pa.array(raw, pa.binary()),
                ], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pattern_counts(patterns: list[tuple[int, ...]], amount: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each of few patterns so that the fewest sequences hold ``amount`` of each size.

    The simplex method: starting from patterns of one size alone, the pattern whose sizes are worth the
    most takes the place of one in use, until none is worth more than the sequence it fills.  Fractions
    are dropped.
    """
    sizes = sorted(amount)
    if not sizes:
        return []
    content = np.array([[p.count(s) for s in sizes] for p in patterns], float)
    alone = (content > 0).sum(axis=1) == 1
    used = (content * alone[:, None]).argmax(axis=0)
    need = np.array([amount[s] for s in sizes], float)
    for _ in range(100 * len(sizes)):
        times = np.linalg.solve(content[used].T, need)
        worth = content @ np.linalg.solve(content[used], np.ones(len(sizes)))
        best = worth.argmax()
        if worth[best] < 1 + 1e-9:
            break
        change = np.linalg.solve(content[used].T, content[best])
        limits = np.divide(times, change, out=np.full(len(times), np.inf), where=change > 1e-9)
        used[limits.argmin()] = best
    return [(patterns[i], int(n + 1e-6)) for i, n in zip(used, times) if n + 1e-6 >= 1]


class Plan:
    """Which lengths go together, for a corpus known by how many pieces it has of each length.

    Sequences with the same contents are one entry with a count, so the plan's size depends on the
    capacity and not on the corpus.
    """

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS):
        self.capacity = capacity
        self.full: list[tuple[tuple[int, ...], int]] = []  # lengths in a sequence, sequences
        self.open: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
        self.rooms: list[int] = []  # those that some sequence has left
        large = {n: c for n, c in counts.items() if n > capacity // 4}
        self._place_large(large, groups)
        for length in sorted((n for n in counts if n not in large), reverse=True):
            self._best_fit(length, counts[length])

    def _add(self, lengths: tuple[int, ...], count: int) -> None:
        room = self.capacity - sum(lengths)
        if not room:
            self.full.append((lengths, count))
            return
        if not self.open[room]:
            bisect.insort(self.rooms, room)
        self.open[room].append((lengths, count))

    def _place_large(self, counts: dict[int, int], groups: int) -> None:
        """Round lengths up within groups, fill sequences by patterns of the few rounded lengths, and
        put the actual lengths in.

        A linear programme says how often to use each pattern; what its fractions leave over goes into
        the fullest patterns that are still possible."""
        left = [[n, counts[n]] for n in sorted(counts)]
        share = -(-sum(counts.values()) // groups)
        members: dict[int, list[tuple[int, int]]] = {}
        while left:
            own, need = [], share
            while left and need:
                taken = min(need, left[0][1])
                own.append((left[0][0], taken))
                need -= taken
                left[0][1] -= taken
                if not left[0][1]:
                    left.pop(0)
            members.setdefault(own[-1][0], []).extend(own)
        amount = {size: sum(c for _, c in own) for size, own in members.items()}
        patterns = [p for k in (1, 2, 3) for p in combinations_with_replacement(sorted(members), k)
                    if sum(p) <= self.capacity]
        wanted = [*pattern_counts(patterns, amount), *(
            (p, sum(amount.values())) for p in sorted(patterns, key=lambda p: (-sum(p), len(p))))]
        for pattern, times in wanted:
            times = min(times, *(amount[s] // pattern.count(s) for s in set(pattern)))
            for s in pattern:
                amount[s] -= times
            while times:
                heads = [h for s in dict.fromkeys(pattern) for h in self._take(members[s], pattern.count(s))]
                same = min(times, *(count for _, count in heads))
                self._add(tuple(length for length, _ in heads), same)
                for s, (length, count) in zip(pattern, heads):
                    if count > same:
                        members[s].append((length, count - same))
                times -= same

    @staticmethod
    def _take(runs: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """Remove ``k`` runs of equal lengths; a run is halved where there are fewer."""
        while len(runs) < k:
            runs.sort(key=lambda r: r[1])
            length, count = runs.pop()
            runs += [(length, count - count // 2), (length, count // 2)]
        return [runs.pop() for _ in range(k)]

    def _best_fit(self, length: int, count: int) -> None:
        """Put pieces where the least room is left, and into new sequences when none has room."""
        while count and (at := bisect.bisect_left(self.rooms, length)) < len(self.rooms):
            room = self.rooms[at]
            lengths, times = self.open[room].pop()
            used = min(count, times)
            if times > used:
                self.open[room].append((lengths, times - used))
            elif not self.open[room]:
                self.rooms.pop(at)
            self._add((*lengths, length), used)
            count -= used
        each = self.capacity // length
        if count >= each:
            self._add((length,) * each, count // each)
        if count % each:
            self._add((length,) * (count % each), 1)

    def places(self) -> tuple[np.ndarray, ...]:
        """For runs of pieces of one length: length, first rank, first sequence, offset."""
        out, ranks, sequence = [], defaultdict(int), 0
        for lengths, times in [*self.full, *(x for same in self.open.values() for x in same)]:
            offset = 0
            for n in lengths:
                out.append((n, ranks[n], sequence, offset))
                ranks[n] += times
                offset += n
            sequence += times
        return tuple(np.array(sorted(out), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The number of pieces of each length decides the plan (see :class:`Plan`); then each piece takes
    the place that its rank among those of its length has.  Ranks are counted in salted parts, so a
    frequent length is no bottleneck.  Pieces of equal length are interchangeable, repeated rows
    are packed as often as they occur, and an empty table has no sequences.
    """
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.drop("sequence_id", "offset").withColumn(
        "_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = saved(salted.groupBy("length", "_salt").count(), "lengths")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.join(first, ["length", "_salt"]).withColumn(
        "_rank", F.col("_first") + F.row_number().over(own) - 1).drop("_first", "_salt")
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for length, *run in zip(*(column.tolist() for column in Plan(total, capacity, groups).places())):
        runs[length].append(tuple(run))
    places = pieces.sparkSession.createDataFrame(
        list(runs.items()), "_length long, _runs array<struct<rank:long,sequence:long,offset:long>>")
    run = F.expr("element_at(filter(_runs, r -> r.rank <= _rank), -1)")
    # The plan has at most one row per length, and its size depends on the capacity alone.
    placed = ranked.join(F.broadcast(places), F.col("length") == F.col("_length")).withColumn("_run", run)
    return placed.select(*[c for c in ranked.columns if c != "_rank"], (
        F.col("_run.sequence") + F.col("_rank") - F.col("_run.rank")).alias("sequence_id"),
        F.col("_run.offset").alias("offset"))


def piece_crc32(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
