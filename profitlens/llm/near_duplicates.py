"""Documents whose sets of word n-grams overlap, and the groups that such links form."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlens.llm.components import connected_components
from profitlens.llm.storage import join_groups, likely_matches, saved
from profitlens.llm.text import BYTE_VALUES, blocks, frees_memory, mix, prefix_hashes, span_hashes, utf8

#: Sets that one task compares with each other at a time.
TILE = 512
#: Most n-grams whose frequency orders the search; all others count as rare.
FREQUENT = 500_000
#: Bytes of text whose sets are made at a time; a longer document is taken alone.
SET_BYTES = 1 << 20
#: N-grams after which a task counts those that repeat among them.
COUNTED = 700_000
#: Texts or sets that a Python worker gets at a time.
BATCH = 2000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: As BYTE_VALUES, with A-Z valued as a-z.
LOWERED = BYTE_VALUES.copy()
LOWERED[65:91] = BYTE_VALUES[97:123]


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int = 5) -> Iterator[np.ndarray]:
    """For every text its distinct n-grams of ``words`` words, as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A-Z equal a-z.  A text of fewer words has its whole
    sequence as its only n-gram, one without words none.
    """
    space = SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = space
    edge[starts] = True
    first = np.flatnonzero(~space & edge[:-1])
    edge[:-1] = space
    edge[starts] = edge[-1] = True
    last = np.flatnonzero(~space & edge[1:]) + 1
    word = mix(span_hashes(prefix_hashes(LOWERED[data]), first, last))
    joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + word[k:k + len(joined)]
    joined = mix(joined)
    at = np.searchsorted(first, starts)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= words:
            yield np.unique(joined[lo:hi - words + 1])
        elif hi > lo:
            short = np.uint64(hi - lo)
            for w in word[lo:hi]:
                short = mix(np.array([short]) * np.uint64(0xD6E8FEB86659FD93) + w)[0]
            yield np.array([short])
        else:
            yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with a hashed bit for each n-gram, at least twice as long as the set is large.

    Lengths are powers of two, so a bitmap of twice the length can be folded to match.
    """
    bits = np.zeros(max(64, 1 << (2 * len(shingles) - 1).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits)


def passing(sizes: np.ndarray, signatures: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, in order of size, the later ones that it may link with.

    Bits that one signature has and the other lacks stand for n-grams that are not shared, which
    bounds the overlap from above.
    """
    width = np.array([len(s) for s in signatures])
    for w in np.unique(width):
        first, last, end = (int(x) for x in (
            np.searchsorted(width, w), np.searchsorted(width, w, "right"), np.searchsorted(width, 2 * w, "right")))
        bits = np.stack([s if len(s) == w else s[:w] | s[w:] for s in signatures[first:end]]).view(np.uint64)
        for i in range(first, last):
            stop = min(end, int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right")))
            if stop <= i + 1:
                continue
            own, others, size = bits[i - first], bits[i + 1 - first:stop - first], sizes[i + 1:stop]
            missing = np.bitwise_count(own & ~others).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(others & ~own).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - missing, size - extra)
            yield i, np.flatnonzero(100 * most >= percent * (sizes[i] + size - most)) + i + 1


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[list[np.ndarray]]:
    data, starts = utf8(batch.column("text"))
    for lo, hi in blocks(starts, SET_BYTES):
        yield list(shingle_sets(data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo], words))


def _repeated(sets: list[np.ndarray]) -> list[dict[str, int]]:
    """The n-grams that more than one of the sets has, with their counts."""
    grams, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts > 1
    return [{"gram": int(g), "n": int(n)} for g, n in zip(grams[often].view(np.int64), counts[often])]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _name_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set, that set's size and, once in a task, its signature; beside some documents
    the n-grams that repeat among those since the last of these."""
    @frees_memory
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            names, sizes, bits, repeated, fresh = [], [], [], [], []
            for sets in _sets(batch, words):
                for s in sets:
                    names.append(set_id(s) if len(s) else None)
                    sizes.append(len(s))
                    bits.append(None)
                    if len(s) and names[-1] not in seen:
                        seen.add(names[-1])
                        fresh.append(s)
                        bits[-1] = signature(s).tobytes()
                repeated.extend([None] * len(sets))
                if sum(map(len, fresh)) > COUNTED:
                    repeated[-1], fresh = _repeated(fresh), []
            if fresh:
                repeated[-1] = _repeated(fresh)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(bits, pa.binary()), pa.array(repeated, pa.list_(pa.struct([("gram", pa.int64()), ("n", pa.int64())]))),
            ], ["doc_id", "set_id", "n_shingles", "signature", "repeated"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.select("doc_id", "text").mapInArrow(
        name, f"doc_id {kind}, set_id long, n_shingles long, signature binary, "
              "repeated array<struct<gram:long,n:long>>"), "sets", BATCH)


def _frequent(named: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, at most FREQUENT, sorted, with their counts.

    Counts leave out n-grams that appear once among COUNTED or so.  They decide in what order n-grams
    are tried, which changes the amount of work and never the result.
    """
    counts = named.select(F.inline("repeated")).groupBy("gram").agg(F.sum("n").alias("n"))
    counts = saved(counts, "frequent")
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") * FREQUENT > total).toPandas()
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows["n"].to_numpy(np.int64)[order]


def _candidates(docs: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """Families of sets that may link: ``leader``, ``set_id`` and ``n``, how many of a set's rarest
    n-grams led it there.  The leader itself is included, with ``n`` 0.

    Two sets that overlap enough share one of their rarest n-grams: of each, those that are left
    when the least possible overlap is taken away, and one more.  The sets that hold such an n-gram
    are put in order of size and parted where the next one is too small to link with any before it.
    Each part joins the family of its largest set.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(named))

    @frees_memory
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        seen = set()
        for batch in batches:
            for sets in _sets(batch, words):
                grams, names, kept, sizes = [], [], [], []
                for s in sets:
                    if not len(s) or (name := set_id(s)) in seen:
                        continue
                    seen.add(name)
                    keep = len(s) - -(-percent * len(s) // 100) + 1
                    names.append(name)
                    kept.append(keep)
                    sizes.append(len(s))
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        count = np.where(known[at] == s, times[at], 0)
                        if count.any():
                            s = s[np.argsort(count, kind="stable")]
                    grams.append(s[:keep])
                if grams:
                    yield pa.RecordBatch.from_arrays([
                        _signed(np.concatenate(grams)), pa.array(np.repeat(names, kept)),
                        pa.array(np.repeat(sizes, kept))], ["gram", "set_id", "size"])

    @frees_memory
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = leader = size = None
        for batch in batches:
            if not batch.num_rows:
                continue
            grams, names, sizes = (batch.column(c).to_numpy() for c in ("gram", "set_id", "size"))
            new = np.empty(len(grams), bool)
            new[0] = grams[0] != gram or 100 * sizes[0] < percent * size
            new[1:] = (grams[1:] != grams[:-1]) | (100 * sizes[1:] < percent * sizes[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(grams)), -1))
            leaders = np.where(at < 0, leader or 0, names[at])
            gram, leader, size = grams[-1], leaders[-1], sizes[-1]
            pairs, counts = np.unique(np.stack([leaders, names])[:, leaders != names], axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*pairs, counts)], ["leader", "set_id", "n"])

    lists = docs.select("text").mapInArrow(rarest, "gram long, set_id long, size long")
    lists = lists.repartition("gram").sortWithinPartitions("gram", F.desc("size"), "set_id")
    pairs = saved(lists.mapInArrow(lead, "leader long, set_id long, n long").groupBy("leader", "set_id").agg(
        F.sum("n").alias("n")), "pairs", BATCH)
    return pairs.unionByName(pairs.select("leader").distinct().select(
        "leader", F.col("leader").alias("set_id"), F.lit(0).cast("long").alias("n")))


def _families(docs: DataFrame, named: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidates with the ``size`` of their sets and a document that has each, ``doc_id``.

    ``closest`` marks a leader and the sets that share more with it than with other leaders.  A
    family that doesn't fit a tile is parted into bands: sets that link are in the same band of
    sizes or in neighbouring ones.
    """
    known = sets.select("set_id", F.col("first_id").alias("doc_id"), "size")
    order = Window.partitionBy("set_id").orderBy(F.desc("n"), "leader")
    families = saved(_candidates(docs, named, words, percent).join(known, "set_id").withColumn(
        "closest", (F.row_number().over(order) == 1) | (F.col("leader") == F.col("set_id"))).drop("n"), "candidates")
    large = families.groupBy("leader").count().where(F.col("count") > TILE).select("leader")
    band = F.floor(F.log("size") / math.log(100 / percent))
    parted = families.join(large, "leader").withColumn("band", F.explode(F.array(band, band + 1)))
    return families.join(large, "leader", "left_anti").unionByName(
        parted.withColumn("leader", F.xxhash64("leader", "band")).drop("band"))


def link_tile(names: list[int], labels: list[int], sets: list[np.ndarray],
              percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a tile into their components, at most one per set.

    Sets are compared in order of size, those whose signatures allow a link exactly.  Sets that are
    known to be in one component, from ``labels`` or from earlier links, are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    group = np.array([labels[i] for i in order])
    links = []
    for i, others in passing(size, [signature(sets[i]) for i in order], percent):
        for j in others.tolist():
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if 100 * shared >= percent * (size[i] + size[j] - shared):
                links.append((names[order[i]], names[order[j]]))
                group[group == group[j]] = group[i]
    return links


def _tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after the other, from batches sorted by ``leader`` and ``tile``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        leader, tile = (table.column(c).to_numpy() for c in ("leader", "tile"))
        cuts = np.flatnonzero((leader[1:] != leader[:-1]) | (tile[1:] != tile[:-1])) + 1
        edges = [0, *cuts.tolist()]
        for start, end in zip(edges, edges[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield rest


def _alive(sets: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """The rows of tiles whose signatures allow a link with another component's set in their tile."""
    columns = ["leader", "tile", "set_id", "label", "doc_id"]

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tile_rows(batches):
            size, group = (rows.column(c).to_numpy() for c in ("size", "label"))
            bits = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows.column("signature")]
            alive = np.zeros(len(size), bool)
            for i, others in passing(size, bits, percent):
                others = others[group[others] != group[i]]
                alive[others] = True
                alive[i] |= len(others) > 0
            if alive.any():
                yield from rows.select(columns).filter(pa.array(alive)).to_batches()

    kept = tiles.select(*columns)
    signed = tiles.select(*columns, "size").join(sets.select("set_id", "signature"), "set_id")
    return saved(signed.repartition("leader", "tile")
                 .sortWithinPartitions("leader", "tile", "size").mapInArrow(keep, kept.schema), "alive", BATCH)


def _link(docs: DataFrame, sets: DataFrame, tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in the tiles: rows of ``leader``, ``tile``, ``set_id``, ``label``, ``size``
    and ``doc_id``, a document that has the set."""
    columns = ["leader", "tile", "set_id", "label"]

    @frees_memory
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for block in _sets(batch, words) for s in block]
            # Another text under the same id has another set.
            own = [i for i, name in enumerate(batch.column("set_id").to_pylist())
                   if len(sets[i]) and set_id(sets[i]) == name]
            rows = batch.select(columns).take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([sets[i].tobytes() for i in own], pa.binary())], [*columns, "shingles"])

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tile_rows(batches):
            sets = [np.frombuffer(b.as_buffer(), np.uint64) for b in rows.column("shingles")]
            links = link_tile(rows.column("set_id").to_pylist(), rows.column("label").to_pylist(), sets, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    alive = _alive(sets, tiles, percent)
    texts = likely_matches(docs.select("doc_id", "text"), alive, "doc_id")
    rows = texts.join(alive, "doc_id").select(*columns, "text").mapInArrow(
        shingles, "leader long, tile long, set_id long, label long, shingles binary")
    return saved(rows.repartition("leader", "tile").sortWithinPartitions("leader", "tile")
                 .mapInArrow(compare, "a long, b long"), "links", BATCH)


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns per document ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest ``doc_id`` that links reach.  No link between different sets is lost: copies share one
    set, which is searched for once; candidates come from an exact bound; and families of candidates
    are compared in tiles of ``TILE`` sets, large ones in bands of similar size, by their signatures
    first.  In the first round every set meets only the family that it shares most with, which joins
    most of those that link.  In the second, sets meet all others of their families that are still
    in another component.

    Null, empty and blank texts have no n-grams and are linked with nothing.  Rows that repeat a
    ``doc_id`` are kept.  Other columns are ignored.
    """
    named = _name_sets(docs, words)
    sets = saved(named.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("n_shingles").alias("size"), F.max("signature").alias("signature")), "distinct-sets")
    families = saved(_families(docs, named, sets, words, percent), "families")
    links = _link(docs, sets, _first_round(families.where("closest")), words, percent)
    labels = saved(connected_components(links), "components")
    links = links.unionByName(_link(docs, sets, _second_round(families, labels), words, percent))
    labels = saved(connected_components(links), "components")

    joined = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = saved(joined.join(firsts, "component").select("set_id", "copies", "component_id"), "groups")
    rows = named.select("doc_id", "n_shingles", "set_id")
    alone = rows.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    total = groups.agg(F.sum("copies")).first()[0] or 0
    return join_groups(rows, groups, "set_id", "copies", total).select(
        "doc_id", "n_shingles", "component_id").unionByName(alone)


def _first_round(families: DataFrame) -> DataFrame:
    """Tiles of all families.  Where a family needs more than one, one of its sets is in all of them."""
    tiles = F.ceil(F.col("members") / TILE)
    sizes = families.groupBy("leader").agg(
        F.count("*").alias("members"), F.min("set_id").alias("head")).where("members > 1")
    placed = families.join(sizes, "leader").withColumn("tile", F.when(
        F.col("head") == F.col("set_id"), F.sequence(F.lit(0).cast("long"), tiles - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_id"), tiles))))
    return placed.withColumn("tile", F.explode("tile")).withColumn("label", F.col("set_id"))


def _second_round(families: DataFrame, labels: DataFrame) -> DataFrame:
    """Tiles in which the sets outside a family's main component meet all its sets."""
    labelled = saved(families.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "leader", "set_id", "doc_id", "size", F.coalesce("component", "set_id").alias("label")), "labelled")
    parts = labelled.groupBy("leader", "label").agg(F.count("*").alias("n"))
    main = parts.groupBy("leader").agg(
        F.max(F.struct("n", "label"))["label"].alias("main"), F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
    half = F.when(F.col("members") > TILE, TILE // 2).otherwise(TILE)
    rows = labelled.join(main, "leader").withColumns({
        "across": F.ceil(F.col("members") / half), "down": F.ceil(F.col("others") / half)})
    column = F.pmod(F.xxhash64("set_id"), F.col("across"))
    line = F.pmod(F.xxhash64("set_id"), F.col("down"))
    one = F.lit(1).cast("long")
    all_lines = F.transform(F.sequence(one, F.col("down")), lambda y: (y - 1) * F.col("across") + column)
    all_columns = F.transform(F.sequence(one, F.col("across")), lambda x: line * F.col("across") + x - 1)
    where = F.when(F.col("label") == F.col("main"), all_lines).otherwise(
        F.array_distinct(F.concat(all_lines, all_columns)))
    return rows.select("leader", "set_id", "doc_id", "size", "label", F.explode(where).alias("tile"))
