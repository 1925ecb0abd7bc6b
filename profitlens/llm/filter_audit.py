"""What each document filter removes, at every place of every order that the filters can have."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.storage import join_groups, saved

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: What can be true of a document at a step: still there after it, removed by it, failing its filter
#: though removed before, failing no other filter.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
#: Counts are this wide within a packed number, so no sum of documents spills into the next one.
FIELD_BYTES = 8
FEWEST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10


def text_failures(text: Column) -> Column:
    """One bit per filter that looks at a text alone, A first: too few words, too many repeated words,
    too many capitals, markup characters.  Words are runs without ASCII white space."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    tests = (F.size(words) < FEWEST_WORDS,
             100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
             100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.char_length(text),
             text.rlike(r"[#$%&*|]"))
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def outcomes(mask: int) -> np.ndarray:
    """For a document that fails the filters in ``mask``: orders × steps × ``OUTCOMES``, each 0 or 1."""
    out = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), bool)
    for order, steps in zip(ORDERS, out):
        there = True
        for name, step in zip(order, steps):
            bit = 1 << FILTERS.index(name)
            fails = bool(mask & bit)
            step[:] = there and not fails, there and fails, fails and not there, mask == bit
            there = there and not fails
    return out


def packed(mask: int) -> int:
    """:func:`outcomes` as one number with a field of ``FIELD_BYTES`` for each."""
    return int.from_bytes(outcomes(mask).astype("<i8").tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The counts in a sum of packed numbers."""
    shape = len(ORDERS), len(FILTERS), len(OUTCOMES)
    return np.frombuffer(total.to_bytes(FIELD_BYTES * int(np.prod(shape)), "little"), "<i8").reshape(shape)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count what every filter does at every step of all 120 orders, for each value of ``part``.

    A text fails A with fewer than 100 words, B when under 80% of its words are distinct, C when over
    10% of its code points are the letters A-Z, D when it holds any of ``#$%&*|``, and E when a smaller
    ``doc_id`` has the same text.  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document counts
    as good or toxic when any of its labels is 1.  Returns ``part``, ``filter_order``, ``step`` (1 to 5)
    and counts of documents: ``OUTCOMES``, ``good_lost``, ``toxic_lost`` (labelled ones removed at the
    step) and ``shapley`` (removed by the step's filter, summed over all orders).

    Null texts are empty, and a null part is the empty string.  A row without a ``doc_id`` has no labels
    and never fails E.  Rows that repeat a ``doc_id`` count each time and aren't copies of each other.
    An empty table has no parts.  Other columns are ignored.

    Documents are counted by part, failed filters and labels before anything is packed, so a part of any
    size comes down to at most 128 numbers, whose packed multiples are summed and unpacked once.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_failures(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "failures")
    copies = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    failed = join_groups(rows, saved(copies, "copies"), "digest", "copies", rows.count())
    known = labels.groupBy("doc_id").agg(*(
        F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")))
    counts = failed.withColumn("mask", F.col("mask") + copied).join(known, "doc_id", "left").groupBy(
        "part", "mask", F.coalesce("quality", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic")).count()

    def unpack(table: pa.Table) -> pa.Table:
        every = good = toxic = 0
        for row in table.to_pylist():
            number = row["count"] * packed(row["mask"])
            every += number
            good += number * row["good"]
            toxic += number * row["toxic"]
        sums = unpacked(every)
        removed = OUTCOMES.index("removed")
        columns = [*np.moveaxis(sums, -1, 0), unpacked(good)[:, :, removed], unpacked(toxic)[:, :, removed]]
        letters = np.array([list(order) for order in ORDERS])
        shapley = np.zeros(letters.shape, np.int64)
        for name in FILTERS:
            shapley[letters == name] = sums[:, :, removed][letters == name].sum()
        steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))
        return pa.Table.from_arrays([
            pa.array([table["part"][0].as_py()] * len(steps)), pa.array(np.repeat(ORDERS, len(FILTERS))),
            pa.array(steps), *(pa.array(c.ravel()) for c in (*columns, shapley))], names)

    names = ["part", "filter_order", "step", *OUTCOMES, "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names[3:])
    return counts.groupBy("part").applyInArrow(unpack, schema)
