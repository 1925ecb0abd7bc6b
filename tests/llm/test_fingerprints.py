"""Edits join neighbouring documents, and fingerprints tell how much is shared."""

import hashlib

from corpora import corpus, frame
from profitlens.llm.fingerprints import SpanTable, fingerprint, fingerprint_documents, likeness


def test_edits_and_likeness(spark):
    rows = sorted(dict(corpus(families=20)).items())
    got = {r["doc_id"]: r for r in fingerprint_documents(frame(spark, rows[::-1])).collect()}
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["fingerprint"] == fingerprint(text).tobytes().hex()
        assert got[i]["near_next"] == likeness(fingerprint(text), fingerprint(after))
        same = [a == b for a, b in zip(text.encode(), edited.encode())] + [False]
        assert got[i]["same_start"] == same.index(False)
        if len(text) > 200:
            assert got[i]["near_edited"] > 0.4


def test_odd_tables(spark):
    assert fingerprint_documents(frame(spark, [])).count() == 0
    assert fingerprint_documents(frame(spark, [(5, "abcdefgh")])).first()["near_next"] == 1
    assert fingerprint_documents(frame(spark, [(1, "a"), (1, "a"), (None, "b"), (2, None)])).count() == 4


def test_large_ids(spark):
    rows = [((1 << 62) + k * 1_000_003 + 1, f"text {k} " * 3) for k in range(200)]
    for docs in (rows, [(None, "no id"), *rows]):
        got = {r["doc_id"]: r["edited_sha256"] for r in fingerprint_documents(frame(spark, docs)).collect()}
        assert set(got) == {i for i, _ in docs}
        for (i, text), (_, after) in zip(docs, [*docs[1:], docs[0]]):
            cut = len(text) // 4
            assert got[i] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()


def test_common_extension():
    a, b = SpanTable(b"xxabcabcabd"), SpanTable(b"abcabcabcabc")
    assert a.common_extension(2, b, 0) == 8
    assert a.common_extension(0, b, 0) == 0
    assert a.common_extension(11, b, 3) == 0
    assert a.hashes(2, 5) == a.hashes(5, 8) == b.hashes(9, 12)
