"""Equal texts are found within a delivery and across deliveries."""

import hashlib
import re

from corpora import corpus, frame
from profitlens.llm.exact_dedup import DigestIndex, deduplicate


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_matches_brute_force(spark):
    rows = corpus()
    groups = {}
    for i, t in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i))
    got = {r["doc_id"]: r for r in deduplicate(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        same = groups[bare(t)]
        assert got[i]["keep_id"] == min(same)[1]
        assert got[i]["group_size"] == len(same)
        assert got[i]["kept"] == (min(same)[1] == i)
        assert bytes(got[i]["digest"]) == hashlib.sha256(bare(t).encode()).digest()


def test_later_delivery_keeps_earlier_rows(spark):
    index = DigestIndex(spark)
    index.add(frame(spark, [(1, "a b"), (2, "c")]))
    later = {r["doc_id"]: r for r in index.add(frame(spark, [(3, "a  b  "), (4, "d"), (5, "d ")])).collect()}
    assert (later[3]["keep_id"], later[3]["kept"]) == (1, False)
    assert (later[4]["keep_id"], later[5]["keep_id"], later[5]["kept"]) == (5, 5, True)
    assert spark.table(index.table).count() == 3


def test_empty_table_repeated_rows_and_clashing_names(spark):
    assert deduplicate(frame(spark, [])).count() == 0
    clash = frame(spark, [(1, "a", 7, "x"), (1, "a", 8, "y"), (None, "b", 9, "z")],
                  "doc_id long, text string, group_size long, digest string")
    got = deduplicate(clash).collect()
    assert sorted((str(r["doc_id"]), r["group_size"], r["kept"]) for r in got) == [
        ("1", 2, True), ("1", 2, True), ("None", 1, True)]
