"""Removed bytes equal those of a brute-force count of all strings."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from corpora import corpus, frame
from profitlens.llm.repeated_spans import find_tiles, remove_repeated_spans
from profitlens.llm.text import BLOCK_BYTES, BYTE_VALUES, prefix_hashes, segments


def brute_force(rows, length):
    texts = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out[i] = (bytes(b for b, g in zip(t, gone) if not g), sum(1 for s in bytes(gone).split(b"\0") if s))
    return out


def shared_passages(seed):
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abé ", k=n))
    passages = [letters(rng.randint(35, 90)) for _ in range(4)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else letters(rng.randint(1, 60))
                     for _ in range(rng.randint(1, 6))) for _ in range(60)]
    return list(enumerate([*texts, "x" * 200, "ab" * 90, None, "", texts[0], passages[0] * 2]))


@pytest.mark.parametrize("rows, length", [(shared_passages(1), 40), (shared_passages(2), 25),
                                          (corpus(families=15), 50)])
def test_matches_brute_force(spark, rows, length):
    got = remove_repeated_spans(frame(spark, rows), length).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in got} == brute_force(rows, length)


def test_repeated_and_null_ids(spark):
    texts = [t for _, t in shared_passages(3)]
    want = brute_force(enumerate(texts), 40)
    for ids in ([None] * len(texts), [k % 7 or None for k in range(len(texts))]):
        got = remove_repeated_spans(frame(spark, list(zip(ids, texts))), 40).collect()
        assert sorted((str(r["doc_id"]), bytes(r["kept"]), len(r["spans"])) for r in got) == sorted(
            (str(i), *want[k]) for k, i in enumerate(ids))


def test_text_of_several_blocks(spark):
    letters = np.random.default_rng(1).integers(97, 123, 9_000_000, np.uint8).tobytes().decode()
    passage, edge = letters[:600].upper(), BLOCK_BYTES - 300
    long = f"{letters[:edge]}1{passage}2{letters[edge:8_000_000]}3{passage}4{letters[8_000_000:]}"
    got = {r["doc_id"]: r for r in remove_repeated_spans(
        frame(spark, [(1, long), (2, f"5{passage}6"), (3, "x" * 9_000_000), (4, "short")])).collect()}
    assert [s["start"] for s in got[1]["spans"]] == [edge + 1, 8_000_000 + 603]
    assert bytes(got[1]["kept"]).decode() == long.replace(passage, "")
    assert (got[2]["kept"], got[3]["kept"], got[4]["kept"]) == (b"56", b"", b"short")


def test_strings_with_equal_polynomial_hashes(spark):
    # Sums of signed powers like these vanish modulo 2**64 for every odd base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = [prefix_hashes(BYTE_VALUES[np.frombuffer(t.encode(), np.uint8)])[-1] for t in (one, other)]
    assert hashes[0] == hashes[1]
    rows = [(1, one), (2, other)]
    got = remove_repeated_spans(frame(spark, rows), 2048).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in got} == dict(rows)


def test_empty_table(spark):
    assert remove_repeated_spans(frame(spark, [])).count() == 0


def test_memory_of_large_batches():
    data = np.random.default_rng(2).integers(97, 123, 6_000_000, np.uint8)
    starts = np.arange(0, len(data) + 1, 3000)
    tracemalloc.start()
    try:
        for lo, hi, first, end in segments(starts, 399):
            find_tiles(data[first:end], starts[lo:hi + 1] - first, 400)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
