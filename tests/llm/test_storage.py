"""Intermediate tables take little room."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from corpora import frame
from profitlens.llm.storage import saved


def test_saved_tables_are_compressed_well(spark):
    table = saved(frame(spark, [(1, "some text")]).coalesce(1), "compressed")
    files = [pq.ParquetFile(urlparse(f).path) for f in table.inputFiles()]
    assert {f.metadata.row_group(0).column(1).compression for f in files if f.metadata.num_rows} == {"ZSTD"}
    assert table.collect() == [(1, "some text")]
