"""Groups of near-duplicates equal those of comparing all pairs."""

import random
import re

import pytest

from corpora import corpus, edited, frame, words
from profitlens.llm import near_duplicates
from profitlens.llm.near_duplicates import group_near_duplicates


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows, percent=75):
    sets = [(i, shingles(t)) for i, t in rows]
    component = {i: i for i, _ in rows}
    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and component[i] != component[j]:
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    return {i: (len(s), component[i]) for i, s in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    rows = corpus(seed, families=25)
    assert found(group_near_duplicates(frame(spark, rows))) == brute_force(rows)


def test_large_family_is_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rng = random.Random(5)
    base = words(rng, 150)
    rows = [(i, " ".join(edited(rng, base, rng.choice([0.01, 0.02, 0.04])))) for i in range(90)]
    assert found(group_near_duplicates(frame(spark, rows))) == brute_force(rows)


def test_empty_table_and_texts_without_words(spark):
    assert group_near_duplicates(frame(spark, [])).count() == 0
    blank = frame(spark, [(4, None), (5, ""), (6, " \n")])
    assert found(group_near_duplicates(blank)) == {4: (0, 4), 5: (0, 5), 6: (0, 6)}
