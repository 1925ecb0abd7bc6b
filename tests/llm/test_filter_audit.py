"""Counts of all filters equal those of applying them document by document."""

import random
import re
from collections import Counter
from itertools import permutations

from corpora import corpus, frame, words
from profitlens.llm.filter_audit import audit_filters


def failures(doc_id, text, rows):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
    return {name for name, fails in tests.items() if fails}


def brute_force(rows, labels):
    counts = Counter()
    parts = {lang or "" for *_, lang in rows}
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, t in labels if i is not None and t == 1}
    for doc_id, text, lang in rows:
        failed, part = failures(doc_id, text or "", rows), lang or ""
        for order in permutations("ABCDE"):
            there = True
            for step, name in enumerate(order, 1):
                key = part, "".join(order), step
                removed = there and name in failed
                counts[*key, "redundant"] += name in failed and not there
                counts[*key, "unique_fails"] += failed == {name}
                there = there and not removed
                counts[*key, "kept"] += there
                counts[*key, "removed"] += removed
                counts[*key, "good_lost"] += removed and doc_id in good
                counts[*key, "toxic_lost"] += removed and doc_id in toxic
                counts[part, name, "shapley"] += removed
    names = "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"
    return {(part, "".join(order), step): (*(counts[part, "".join(order), step, n] for n in names),
                                           counts[part, order[step - 1], "shapley"])
            for part in parts for order in permutations("ABCDE") for step in range(1, 6)}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    long = [" ".join(words(rng, 130)) for _ in range(6)]
    texts = [t for _, t in corpus(families=3)] + long * 2 + [
        long[0].upper(), long[1] + " #", "same " * 120, " ".join(map(str, range(150))), "É" * 10 + "A"]
    rows = [(i * 7 % 1009, t, rng.choice(["en", "fr", None, ""])) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, long[0], "en"), (None, None, "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows[::2] if i is not None]
    labels += labels[:3] + [(None, 1, 1), (5000, 1, 1)]
    got = audit_filters(frame(spark, rows, "doc_id long, text string, lang string"),
                        frame(spark, labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == brute_force(rows, labels)


def test_odd_tables(spark):
    labels = frame(spark, [], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, lang string, mask int, part string, copies int"
    assert audit_filters(frame(spark, [], schema), labels).count() == 0
    got = audit_filters(frame(spark, [(1, "a " * 50_000, "en", 3, "x", 1)] * 2, schema), labels)
    assert got.count() == 600 and got.where("part = 'en' and removed = 2").count() > 0
