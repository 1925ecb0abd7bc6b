"""Helpers that combine small DataFrames without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames (column names disjoint).

    Each frame is a global aggregate (always exactly one row).  They are stacked
    with nulls in each other's columns and folded by one global aggregate, so
    the plan has no join and no cross product.
    """
    cols = [(c, f.schema[c].dataType) for f in frames for c in f.columns]
    stacked = None
    for f in frames:
        own = set(f.columns)
        s = f.select(*[F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in cols])
        stacked = s if stacked is None else stacked.unionByName(s)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c, _ in cols])
