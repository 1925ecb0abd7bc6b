"""Moved middles follow the rule for tokens, draws and forms, and every text comes back."""

import hashlib
import re

import pytest

from corpora import corpus, frame
from profitlens.llm.fill_in_middle import fill_in_middle, rearrange, restore, restore_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_follows_the_rule_and_restores(spark):
    odd = ["a <P> b", "<S>", "x<M", "é 漢字 😀 b \n", "  lead", "trail \t", "\n", "<P", "S> <M < P>"] * 9
    rows = corpus() + [(20_000 + i, t) for i, t in enumerate([*odd, "long words " * 200_000])]
    moved = fill_in_middle(frame(spark, rows))
    got = {r["doc_id"]: tuple(r)[1:] for r in moved.collect()}
    assert got == {i: expected(i, t or "") for i, t in rows}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    assert {r["doc_id"]: r["text"] for r in restore_texts(moved).collect()} == {i: t or "" for i, t in rows}


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_comes_back(form):
    text = "<a é<P S>>M".encode()
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            output = rearrange(text, first, second, form)
            assert len(output) == len(text) + 9
            assert restore(bytes(output), form) == text


def test_odd_tables(spark):
    assert fill_in_middle(frame(spark, [])).count() == 0
    clash = frame(spark, [(1, "a b", "x", 2), (1, "a b", "y", 3), (None, "c d", None, None)],
                  "doc_id long, text string, form string, n long")
    got = fill_in_middle(clash).collect()
    assert [r["n"] for r in got] == [2, 2, 2] and got[0] == got[1]
    assert restore_texts(fill_in_middle(clash)).count() == 3
