"""Stages keep clean documents, and each decision takes effect; the secret is made up."""

import random

from corpora import frame
from test_language_id import texts

import corpus_pipeline


def test_stages(spark):
    clean = [(i, t, lang, "s", len(t)) for i, lang, t in texts(3, 40)]
    body = clean[0][1] + " " + " ".join(f"ing{'ing' * (k % 5)} wh{k % 7 * 'ould'}" for k in range(40))
    rows = clean + [(100, "12 34", "en", "s", 5), (101, clean[1][1] + "  ", "en", "s", 9),
                    (102, body, "en", "s", 1), (103, body + " tion", "en", "s", 1), (104, None, None, None, None),
                    (105, "the tion ould token=Abcdef123456 thing", "en", "s", 5)]
    docs = frame(spark, rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(dict((r[0], 0) for r in rows)) - set(seen[0]) == {100, 104}
    assert 101 not in seen[1] and 1 in seen[1] or 1 not in seen[1] and 101 in seen[1]
    assert 102 in seen[2] and 103 not in seen[2]
    assert set(seen[3]) == set(seen[2]) and seen[3][105] == "the tion ould [secret] thing"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r[0] for r in packed.select("doc_id").collect()} == set(seen[3])


def test_repeated_and_null_ids(spark):
    one, two, three, four = (t for _, _, t in texts(5, 4))
    near = " ".join(f"ing{'ing' * (k % 5)} wh{k % 7 * 'ould'}" for k in range(60))
    rows = [(1, one)] * 5 + [(2, two), (2, three), (3, three), (None, four), (None, four), (None, near),
                             (4, near + " tion"), (4, two + " ")]
    docs = frame(spark, rows)
    exact = corpus_pipeline.distinct_texts(spark, docs, "")
    assert sorted(r["text"].strip() for r in exact.collect()) == sorted([one, two, three, four, near, near + " tion"])
    kept = corpus_pipeline.distinct_contents(spark, docs, "")
    assert sorted(r["text"].strip() for r in kept.collect()) == sorted([one, two, three, four, near])


def test_unlearned_languages(spark):
    clean = [(i, t, lang) for i, lang, t in texts(3, 1500)]
    short = [(5000, "Schung einkeit.", None), (5001, "The tion ould", None), (5002, "Eaument queoux", None),
             (5003, " ".join(t for _, t, _ in clean[:12]), None)]  # several languages
    rng = random.Random(4)  # made-up junk
    junk = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30))
    foreign = [(6000, "Все люди рождаются свободными и равными в своём достоинстве и правах.", None),
               (6001, "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。", None), (6002, junk, None),
               (6003, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", None)]
    docs = frame(spark, clean + short + foreign, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {r[0] for r in clean + short}
