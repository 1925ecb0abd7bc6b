"""Shards hold every row once, in a random order without gaps."""

from corpora import corpus, frame
from profitlens.llm.sharding import shard_of, shuffle_into_shards, write_shards


def test_every_row_has_one_place(spark):
    rows = corpus(families=30)
    got = shuffle_into_shards(frame(spark, rows), 4, bucket_bytes=2000).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted((i, t or "") for i, t in rows)
    order = {}
    for r in got:
        order.setdefault(r["shard"], {})[r["slot"]] = r["doc_id"]
    assert set(order) == {0, 1, 2, 3}
    assert all(sorted(o) == list(range(len(o))) for o in order.values())
    assert any([o[k] for k in sorted(o)] != sorted(o.values()) for o in order.values())


def test_seed_decides(spark):
    docs = frame(spark, corpus())
    places = [{(r["doc_id"], r["shard"], r["slot"]) for r in shuffle_into_shards(
        docs.repartition(n), 3, seed).collect()} for n, seed in ((1, 0), (4, 0), (4, 1))]
    assert places[0] == places[1] != places[2]


def test_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(3000)
    moved = ids.select(shard_of(ids["id"], 8).alias("a"), shard_of(ids["id"], 9).alias("b")).collect()
    assert all(r["b"] in (r["a"], 8) for r in moved)
    assert 200 < sum(r["b"] == 8 for r in moved) < 500


def test_odd_tables(spark, workdir):
    assert shuffle_into_shards(frame(spark, []), 8).count() == 0
    same = frame(spark, [(None, "a", 1), (None, "a", 2), (1, None, 3)], "doc_id long, text string, slot int")
    assert shuffle_into_shards(same, 1).select("slot").distinct().count() == 3
    write_shards(shuffle_into_shards(frame(spark, corpus()), 2), f"{workdir}/out")
    assert spark.read.parquet(f"{workdir}/out").count() == len(corpus())
