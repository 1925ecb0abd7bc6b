"""Packed sequences hold every piece once, without gaps, in few sequences."""

from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from corpora import corpus, frame
from profitlens.llm import packing
from profitlens.llm.packing import Plan, WordEncoder, cut_into_pieces, pack
from profitlens.llm.vocabulary import vocabulary_file

ODD = [(1, None), (2, ""), (3, "It's a!b,c. don't x-y_z 12.5%"), (4, "ÀÉ İstanbul ΣΑΣ. 漢字\tkana"),
       (5, "<|endoftext|> tail"), (6, "word " * 5000), (7, "\n \n"), (7, "same id"), (None, "no id")]


def test_ids_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_str(vocabulary_file("word_bpe_49k.json").decode())
    tokenizer.encode_special_tokens = True
    rows = ODD[:7] + [(100 + i, t) for i, t in corpus()]
    pieces = {}
    for r in cut_into_pieces(frame(spark, rows)).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 2048 and r["start"] == len(pieces.get(r["doc_id"], []))
        pieces.setdefault(r["doc_id"], []).extend(ids)
    assert pieces == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}


def test_sequences_have_no_gaps(spark):
    packed = pack(cut_into_pieces(frame(spark, ODD + corpus(families=20)), capacity=64), capacity=64).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= 1.03 * total / 64 + 1
    assert pack(cut_into_pieces(frame(spark, []))).count() == 0


def test_plan_places_every_length():
    rng = np.random.default_rng(3)
    for counts in ({1: 5}, {2048: 3}, {1025: 7, 1023: 7}, {700: 10},
                   dict(zip(*np.unique(rng.integers(1, 2049, 20000), return_counts=True)))):
        counts = {int(k): int(v) for k, v in counts.items()}
        plan = Plan(counts)
        used = {}
        for lengths, times in [*plan.full, *(x for same in plan.open.values() for x in same)]:
            assert sum(lengths) <= 2048 and times > 0
            for n in lengths:
                used[n] = used.get(n, 0) + times
        assert used == counts


def test_patterns_are_chosen_together():
    # The fullest pattern, 945 and two of 551, would leave 1100 alone: 600 sequences.
    plan = Plan({1100: 300, 945: 300, 551: 600})
    assert sum(times for _, times in [*plan.full, *(x for same in plan.open.values() for x in same)]) == 500


class CountingTokenizer:
    def __init__(self, tokenizer):
        self.tokenizer, self.words = tokenizer, 0

    def encode_batch_fast(self, lines, **options):
        self.words += sum(len(line.split(" ")) for line in lines)
        return self.tokenizer.encode_batch_fast(lines, **options)


def test_words_are_tokenised_once():
    encoder = WordEncoder(vocabulary_file("word_bpe_49k.json"))
    encoder.tokenizer = CountingTokenizer(encoder.tokenizer)
    words = ["".join(w) for w in product("abcdefghijk", repeat=5)]
    for start in (0, 40_000, 80_000, 20_000):
        encoder.encode(pa.array([" ".join(words[start:start + 80_000])]))
    assert encoder.tokenizer.words == len({*words[:160_000]})


def test_ids_do_not_depend_on_known_words(monkeypatch):
    texts = [pa.array(["one two, two", None, "three!"]), pa.array(["two four", ""]), pa.array(["five one 66 two"])]
    want = [WordEncoder(vocabulary_file("word_bpe_49k.json")).encode(t) for t in texts]
    for limit in (0, 5, 100):
        monkeypatch.setattr(packing, "CACHED_WORDS", limit)
        encoder = WordEncoder(vocabulary_file("word_bpe_49k.json"))
        for text, (ids, starts) in zip(texts, want):
            got = encoder.encode(text)
            assert got[0].tolist() == ids.tolist() and got[1].tolist() == starts.tolist()


def test_letters_with_marks_of_their_own():
    text = "क़लम שׁוֹ plain"  # the first letters of both words become two characters
    encoder = WordEncoder(vocabulary_file("word_bpe_49k.json"))
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
