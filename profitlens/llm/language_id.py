"""Language identification by unigram models over the pieces of a fixed public vocabulary."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlens.llm.text import blocks, frees_memory, utf8
from profitlens.llm.vocabulary import distinct_words, vocabulary_file

UNDETERMINED = "und"
#: Labelled documents per language that the models are fitted on, in expectation.
FIT_DOCUMENTS = 1000
#: Rounds of expectation maximisation.
FIT_ROUNDS = 3
#: The models are fitted on runs of letters of at most this length; longer ones count in parts.
FIT_LETTERS = 40
#: Letters after which the sums of a long run are scaled, so that they stay within a double.
STRETCH = 40
#: Bytes of text whose distinct words are scored together; a longer document is scored alone.
SCORED_BYTES = 8 << 20
#: Letters of shorter runs that are scored together.
BATCH_LETTERS = 100_000
#: How much likelier, as a logarithm, a text must be in no learned language to count as foreign.
FOREIGN_EVIDENCE = 10.0
LETTERS = re.compile(r"[^\W\d_]+")


def letter_pieces(model: bytes) -> list[str]:
    """The pieces of a SentencePiece vocabulary that are small letters, with ▁ for a word's start."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    pieces = map(vocabulary.id_to_piece, range(vocabulary.get_piece_size()))
    return sorted({p for p in pieces if (bare := p.removeprefix("▁")).isalpha() and bare == bare.lower()})


class Segmenter:
    """All ways to cut a word into pieces, for the sums that the forward algorithm takes."""

    def __init__(self, pieces: list[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.unknown = len(pieces)
        self.lengths = np.array([*map(len, pieces), 1])
        self.longest = int(self.lengths.max())

    def edges(self, word: str) -> Iterator[list[tuple[int, int]]]:
        """For every end in the word, in order, the pieces that end there, each with its length; a letter
        that is no piece is an unknown one."""
        marked = "▁" + word
        found: list[tuple[int, int]] = []
        at = 0
        for end, match in chain(self.automaton.iter(marked), [(len(marked), None)]):
            while at < end:
                yield found if any(n == 1 for _, n in found) else [*found, (self.unknown, 1)]
                found, at = [], at + 1
            if match is not None:
                found.append((match, int(self.lengths[match])))

    def steps(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The same for marked words with a space after each: all ends in order, and their pieces."""
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
        letters[found[self.lengths[found[:, 1]] == 1, 0]] = False
        unknown = np.flatnonzero(letters)
        ends = np.concatenate([found[:, 0], unknown])
        order = np.argsort(ends, kind="stable")
        return ends[order], np.concatenate([found[:, 1], np.full(len(unknown), self.unknown)])[order]


def fit_unigrams(words: list[str], counts: list[int], pieces: list[str]) -> np.ndarray:
    """Piece probabilities (the last: an unknown letter) that make the words likely, summed over all
    segmentations: expected piece counts are taken and normalised in turns, and smoothed by a half."""
    segmenter = Segmenter(pieces)
    lattices = [([[(piece, end + 1 - length) for piece, length in found]
                  for end, found in enumerate(segmenter.edges(w))], n) for w, n in zip(words, counts)]
    p = np.full(len(pieces) + 1, 1 / (len(pieces) + 1)).tolist()
    for _ in range(FIT_ROUNDS):
        expected = [0.5] * len(p)
        for ends, n in lattices:
            size = len(ends)
            forward = [1.0] + [0.0] * size
            for end, found in enumerate(ends):
                forward[end + 1] = sum(forward[start] * p[piece] for piece, start in found)
            backward = [0.0] * size + [n / forward[size]]
            for end in range(size - 1, -1, -1):
                for piece, start in ends[end]:
                    share = backward[end + 1] * p[piece]
                    backward[start] += share
                    expected[piece] += forward[start] * share
        total = sum(expected)
        p = [x / total for x in expected]
    return np.array(p)


class WordScorer:
    """Log-likelihood of words under every language's model, summed over all segmentations."""

    def __init__(self, pieces: list[str], models: np.ndarray):
        self.segmenter, self.models = Segmenter(pieces), models

    def _short(self, runs: list[str]) -> np.ndarray:
        """A row per run.  The sums grow letter by letter in all runs at once."""
        text = "▁" + " ▁".join(runs) + " "
        ends, pieces = self.segmenter.steps(text)
        size = np.array([len(run) + 2 for run in runs])
        first = np.cumsum(size) - size
        start = ends + 1 - self.segmenter.lengths[pieces]
        depth = (np.arange(len(text)) - np.repeat(first, size))[ends]
        order = np.argsort(depth, kind="stable")
        forward = np.zeros((len(text), len(self.models)))  # sums before each letter
        forward[first] = 1
        chance = self.models.T
        for own in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            new = np.flatnonzero(np.diff(ends[own], prepend=-1))
            forward[ends[own][new] + 1] = np.add.reduceat(forward[start[own]] * chance[pieces[own]], new)
        return np.log(forward[first + size - 1])

    def _long(self, run: str) -> np.ndarray:
        """The same for a run of any length, a stretch at a time, each starting from sums near 1."""
        scores = np.zeros(len(self.models))
        forward = [np.ones(len(self.models))]
        for stretch in batched(self.segmenter.edges(run), STRETCH):
            for found in stretch:
                forward.append(sum(forward[-n] * self.models[:, piece] for piece, n in found))
            scale = forward[-1]
            scores += np.log(scale)
            forward = [x / scale for x in forward[-self.segmenter.longest:]]
        return scores

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row per word: its scores, then its number of letter runs."""
        out = np.zeros((len(words), len(self.models) + 1))
        runs: list[str] = []
        rows: list[int] = []
        letters = 0

        def add() -> None:
            np.add.at(out, rows, np.column_stack([self._short(runs), np.ones(len(runs))]))

        for row, word in enumerate(words):
            for run in [word] if word.isalpha() and word.islower() else LETTERS.findall(word.lower()):
                if len(run) > STRETCH:
                    out[row] += [*self._long(run), 1]
                    continue
                runs.append(run)
                rows.append(row)
                letters += len(run)
            if letters > BATCH_LETTERS:
                add()
                runs, rows, letters = [], [], 0
        if runs:
            add()
        return out


class LanguageModel:
    """Languages and their piece probabilities; fitted by :func:`fit`."""

    def __init__(self, languages: list[str], pieces: list[str], models: np.ndarray):
        self.languages, self.pieces, self.models = languages, pieces, models

    def background(self) -> np.ndarray:
        """Piece probabilities of text in no particular language: half those of all languages mixed,
        half the same for every piece.  A text in one of the languages is likelier under its own."""
        return (self.models.mean(axis=0) + 1 / self.models.shape[1]) / 2

    def predict(self, docs: DataFrame, reject_foreign: bool = False) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (its posterior probability) from the whole text alone.

        A text that is null or has no letter is ``und`` with score 0, and so is every text when no
        language was learned; ties go to the first language by name.  With ``reject_foreign`` so is a
        text that is clearly likelier under :meth:`background` than in one learned language or a mix
        of them.  Rows and other columns stay; columns named like the added ones are replaced.
        """
        reject_foreign = reject_foreign and bool(self.languages)
        models = np.vstack([self.models, self.background()]) if reject_foreign else self.models
        shared = docs.sparkSession.sparkContext.broadcast((self.languages, self.pieces, models))

        @frees_memory
        def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages, pieces, models = shared.value
            score = WordScorer(pieces, models)
            names = np.array([*languages, UNDETERMINED], object)
            for batch in batches:
                best, sure = [], []
                texts = batch.column("text")
                for lo, hi in blocks(utf8(texts)[1], SCORED_BYTES):
                    words, codes, starts = distinct_words(_one_line(texts[lo:hi]))
                    table = score(words)
                    if reject_foreign:  # each word in any of the languages
                        mixed = np.logaddexp.reduce(table[:, :-2], axis=1) - math.log(len(languages))
                        table = np.insert(table, -1, mixed, axis=1)
                    sums = np.stack([np.concatenate([[0], np.cumsum(c[codes])])[starts] for c in table.T])
                    sums = np.diff(sums, axis=1).T
                    likely, runs = sums[:, :-1], np.rint(sums[:, -1])
                    if not languages:
                        likely, runs = np.zeros((hi - lo, 1)), np.zeros(hi - lo)
                    if reject_foreign:
                        likely, foreign, mixed = likely[:, :-2], likely[:, -2], likely[:, -1]
                        known = np.maximum(likely.max(axis=1), mixed)
                        runs = np.where(foreign > known + FOREIGN_EVIDENCE, 0, runs)
                    top = likely.argmax(axis=1)
                    chance = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                    best.append(np.where(runs > 0, top, len(languages)))
                    sure.append(np.where(runs > 0, chance, 0.0))
                columns = {n: batch.column(n) for n in batch.schema.names}
                columns["lang_pred"] = pa.array(names[np.concatenate([*best, []]).astype(int)], pa.string())
                columns["score"] = pa.array(np.concatenate([*sure, []]), pa.float64())
                yield pa.RecordBatch.from_pydict(columns)

        plain = docs.drop("lang_pred", "score")
        return plain.mapInArrow(label, plain.withColumns(
            {"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def _one_line(texts: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    return pc.replace_substring(texts.fill_null(""), "\n", " ")


def fit(labelled: DataFrame, model: bytes | None = None, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit one unigram model per value of ``lang``, from ``text`` alone.

    Rows without a language or text are left out.  Each language's model is fitted on about
    ``documents`` of its rows, chosen by a hash of the id; all rows count where there are fewer.
    """
    pieces = letter_pieces(model or vocabulary_file("piece_bpe_32k.model"))
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("count") < documents)
    words = sample.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}{1,%d}" % FIT_LETTERS), F.lit(0))).alias("word"))

    def estimate(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        p = fit_unigrams(own["word"].tolist(), own["count"].tolist(), pieces)
        return pd.DataFrame({"lang": [key[0]], "p": [p]})

    models = words.groupBy("lang", "word").count().groupBy("lang").applyInPandas(
        estimate, "lang string, p array<double>").collect()
    models = sorted((r["lang"], r["p"]) for r in models)
    return LanguageModel([lang for lang, _ in models], pieces,
                         np.array([p for _, p in models]).reshape(len(models), len(pieces) + 1))
