"""Small hand-built input tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from profitlens.sources.tables import SCHEMAS


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def rows_of(spark, table: str, rows: list[dict]):
    """A raw table with the fixed schema; missing columns are null."""
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def m(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))
