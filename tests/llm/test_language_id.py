"""Languages of held-out documents are recognised; the words are made up for the test."""

import math
import random

import numpy as np

from corpora import frame
from profitlens.llm import language_id
from profitlens.llm.language_id import LanguageModel, WordScorer, fit, letter_pieces
from profitlens.llm.vocabulary import vocabulary_file

SYLLABLES = {"de": ["sch", "ung", "ein", "keit", "über"], "en": ["the", "ing", "tion", "wh", "ould"],
             "fr": ["eau", "oux", "ment", "é", "que"]}
SCHEMA = "doc_id long, lang string, text string"


def texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        yield i, lang, " ".join(words).capitalize() + "."


def test_held_out_accuracy_and_odd_texts(spark):
    model = fit(frame(spark, [*texts(1, 150), (900, None, "the"), (901, "en", None)], SCHEMA))
    assert model.languages == ["de", "en", "fr"]
    held_out = list(texts(2, 100))
    odd = [(1000, None, None), (1001, None, ""), (1002, None, "12 + 7 !!"), (1003, None, "ß" * 5000)]
    got = {r["doc_id"]: r for r in model.predict(frame(spark, held_out + odd, SCHEMA)).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, lang, _ in held_out) >= 98
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (1000, 1001, 1002))
    assert got[1003]["lang_pred"] in SYLLABLES and all(0 <= r["score"] <= 1 for r in got.values())


def test_empty_tables_and_clashing_names(spark):
    untrained = fit(frame(spark, [], SCHEMA))
    docs = frame(spark, [(1, "a b", 7)], "doc_id long, text string, score long")
    assert [(r["lang_pred"], r["score"]) for r in untrained.predict(docs).collect()] == [("und", 0.0)]
    assert untrained.predict(docs.limit(0)).count() == 0


def test_forward_sum_covers_all_segmentations():
    from profitlens.llm.language_id import Segmenter, fit_unigrams

    pieces = ["▁a", "a", "b", "ab", "▁ab"]
    p = fit_unigrams(["ab", "b"], [3, 1], pieces)
    assert abs(p.sum() - 1) < 1e-9 and p[4] > p[5]
    ways = [1]
    for found in Segmenter(pieces).edges("ab"):
        ways.append(sum(ways[-length] for _, length in found))
    assert ways[-1] == 4  # ▁ab, ▁a b, ▁ ab, ▁ a b
    assert all(x.strip("▁").isalpha() for x in letter_pieces(vocabulary_file("piece_bpe_32k.model")))
    assert LanguageModel([], [], p).languages == []


def all_segmentations(word, pieces, p):
    """The sum over every way to cut a marked word, each letter that is no piece counting as unknown."""
    if not word:
        return 1.0
    known = {piece: p[i] for i, piece in enumerate(pieces)}
    own = known.get(word[0], p[-1]) * all_segmentations(word[1:], pieces, p)
    return own + sum(known[word[:n]] * all_segmentations(word[n:], pieces, p)
                     for n in range(2, len(word) + 1) if word[:n] in known)


def test_scores_equal_all_segmentations_at_any_length(monkeypatch):
    pieces = ["▁a", "a", "ab", "b", "bab", "▁abab"]
    models = np.random.default_rng(1).dirichlet(np.ones(len(pieces) + 1), 2)
    runs = ["a", "ab", "ababbabac", "babababab"]
    for stretch in (40, 3):
        monkeypatch.setattr(language_id, "STRETCH", stretch)
        table = WordScorer(pieces, models)(runs)
        for row, run in zip(table, runs):
            assert np.allclose(row, [*(math.log(all_segmentations("▁" + run, pieces, m)) for m in models), 1])
    long, longer = WordScorer(pieces, models)(["ab" * 50_000, "ab" * 100_000])[:, 0]
    assert abs(longer / long - 2) < 1e-3
