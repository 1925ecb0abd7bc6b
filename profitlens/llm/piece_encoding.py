"""SentencePiece encoding and decoding with a table of each prefix's last piece."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from profitlens.llm.text import blocks, frees_memory, utf8
from profitlens.llm.vocabulary import (WORD_BLOCK_BYTES, distinct_words, encode_words, spread,
                                       vocabulary_file)

#: Words whose ids a task keeps, and neighbouring pieces that it knows to fit or not.
CACHED_WORDS = 500_000
SPACE = "▁"
#: Stands where a text is cut: before each run of spaces, and between letters that no piece joins.
CUT = "\x01"


class PieceCodec:
    """Encoder and decoder for a SentencePiece model of the merge type with byte fallback."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.begin, self.end = vocabulary.bos_id(), vocabulary.eos_id()
        self.byte_ids, self.ids, self.rank = [0] * 256, {}, {}
        surface = [b""] * size
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                surface[i] = bytes([value])
            elif vocabulary.is_unknown(i):
                surface[i] = " ⁇ ".encode()
            elif not vocabulary.is_control(i):
                self.ids[piece] = i
                self.rank[piece] = -vocabulary.get_score(i)
                surface[i] = piece.replace(SPACE, " ").encode()
        self.length = np.array([len(s) for s in surface])
        self.first = np.cumsum(self.length) - self.length
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.joined = np.ones((256, 256), bool)  # bytes that can follow each other within a piece
        self.joined[:128, :128] = False
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            for left, right in zip(plain := piece.replace(SPACE, " "), plain[1:]):
                if left.isascii() and right.isascii():
                    self.joined[ord(left), ord(right)] = True
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces by definition: the best-ranked neighbours are joined, the leftmost of equals first."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (piece := parts[i] + parts[j]) in self.rank:
                heapq.heappush(heap, (self.rank[piece], i, piece))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, piece = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j] = piece, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side: merging their letters gives them back."""
        fits = self.fits.get((left, right))
        if fits is None:
            want = [left, right] if left else [right]
            fits = self.fits[left, right] = self.merged(left + right) == want
        return fits

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word.  Every prefix has one last piece that fits the last piece of what
        stands before it; going back from the end through that table gives the whole encoding."""
        if word.startswith(SPACE * 2):  # runs of spaces have equal ranks, which the table can't tell
            return self.merged(word)
        ending: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        last = [""]
        for end, found in enumerate(ending):
            for piece in found:
                if self.compatible(last[end + 1 - len(piece)], piece):
                    last.append(piece)
                    break
            else:
                last.append(word[end])
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words or parts of words, each with the spaces before it, as little-endian 32-bit
        integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.fits) > CACHED_WORDS:
            self.fits.clear()
        for word in words:
            if word not in self.known:
                ids = []
                for piece in self.pieces(word.replace(" ", SPACE)):
                    if piece in self.ids:
                        ids.append(self.ids[piece])
                    else:
                        ids.extend(self.byte_ids[b] for b in piece.encode())
                self.known[word] = np.array(ids, "<u4").tobytes()
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without begin and end, and where each text's ids start."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            rows = [self.encode_words([" " + t])[0] if t else b"" for t in texts.to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])])
            return np.frombuffer(b"".join(rows), "<u4"), starts
        return encode_words(*distinct_words(_spaced(texts, self.joined), CUT), self.encode_words)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """UTF-8 texts of id sequences; the space that encoding puts in front is taken away."""
        length = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(length)])[starts]
        raw = spread(self.surface, self.first[ids], length).tobytes()
        return [raw[a:b].removeprefix(b" ") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _spaced(texts: pa.Array, joined: np.ndarray) -> pa.Array:
    """Put a space before every text that isn't empty, and CUT before each later run of spaces and
    between bytes that no piece has side by side.

    Pieces never reach across such a place, so both sides are encoded alike wherever they stand, and
    a word is the same one with and without a comma after it.
    """
    data, starts = utf8(texts)
    space = np.append(data == ord(" "), False)
    inner = np.ones(len(data) + 1, bool)
    inner[starts] = False
    apart = np.append(~joined[data[:-1], data[1:]], [False] * min(len(data), 1))
    cuts = np.flatnonzero(inner[1:] & (apart | (space[1:] & ~space[:-1]))) + 1
    filled = np.diff(starts) > 0
    marked = np.insert(data, np.concatenate([cuts, starts[:-1][filled]]),
                       np.repeat(np.frombuffer(f"{CUT} ".encode(), np.uint8), [len(cuts), filled.sum()]))
    starts = starts + np.searchsorted(cuts, starts) + np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts), pa.py_buffer(marked))


def encode_documents(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Encode every whole text, with begin and end ids, and decode the ids again.

    Returns ``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded``.  Null and empty
    texts have the begin and end ids alone.  Each row is encoded by itself; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or vocabulary_file("piece_bpe_32k.model"))

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (codec.begin, codec.end))
        for batch in batches:
            texts = batch.column("text")
            for lo, hi in blocks(utf8(texts)[1], WORD_BLOCK_BYTES):
                ids, starts = codec.encode(texts[lo:hi])
                raw = ids.tobytes()
                rows = [begin + raw[4 * a:4 * b] + end for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[lo:hi], pa.array(rows, pa.binary()),
                    pa.array(codec.decode(ids, starts), pa.binary()).cast(pa.string()),
                ], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")
