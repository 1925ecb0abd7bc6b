"""Backend CSV exports in, result files out, and profiles of raw files.

Reading binds columns by header name (a CSV schema alone binds by position),
keeps every cell as text and casts with ``try_cast``, so a cell that does not
parse loads as null and never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profitlens.sources.tables import SCHEMAS

_BOM = "\ufeff"


def read_csv_by_header(spark: SparkSession, paths: str | Iterable[str],
                       options: dict[str, str]) -> list[DataFrame]:
    """CSV files as one frame per distinct header.

    Spark names the columns of all files after the first file's header, so only files
    with the same header may share a read.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)

    def read(files: list[str]) -> DataFrame:
        return spark.read.options(header=True, inferSchema=False, **options).csv(files)

    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in spark.read.format("binaryFile").load(paths).select("path").collect():
        by_header.setdefault(tuple(read([row["path"]]).columns), []).append(row["path"])
    return [read(files) for files in by_header.values()] or [read(paths)]


def read_export(spark: SparkSession, paths: str | Iterable[str], schema: StructType | str) -> DataFrame:
    """Read a backend CSV export (comma, UTF-8, quoted, header row, decimal point).

    ``schema`` is a StructType or the name of a raw table.  Columns are picked by
    header name; missing ones are null, extra ones ignored.
    """
    st = SCHEMAS[schema] if isinstance(schema, str) else schema
    frames = read_csv_by_header(spark, paths, {"quote": '"', "escape": '"', "encoding": "UTF-8"})
    return reduce(DataFrame.unionByName, [_conform_export(raw, st) for raw in frames])


def _conform_export(raw: DataFrame, st: StructType) -> DataFrame:
    by_header = {c.lstrip(_BOM).strip(): c for c in raw.columns}
    cols = []
    for f in st.fields:
        if f.name in by_header:
            cols.append(F.col(f"`{by_header[f.name]}`").try_cast(f.dataType).alias(f.name)
                        if f.dataType.typeName() not in ("long", "integer")
                        else F.col(f"`{by_header[f.name]}`").try_cast("decimal(38,6)")
                        .try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def export(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> None:
    """Write a result as CSV (header row) or JSON lines into a new folder ``path``.

    ``single_file`` coalesces to one file, meant for small report tables only.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("errorifexists")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        raise ValueError("fmt must be 'csv' or 'json'")


def profile_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Per text file: size, modification time, delimiter, header columns and line count.

    The delimiter is ';' when it outnumbers ',' in the header line.  Lines are
    counted in a distributed pass over ``spark.read.text`` grouped by file.
    """
    p = paths if isinstance(paths, str) else list(paths)
    # Row ids grow in line order within a split, so the header is the first line
    # of the split starting at byte 0.
    lines = spark.read.text(p).select(
        F.col("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"))
    per_file = lines.groupBy("file", "size", "modified").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.col("value"), F.when(F.col("_block") == 0, F.col("_pos"))).alias("header"))
    header = F.regexp_replace("header", f"^{_BOM}", "")
    semi = F.size(F.split(header, ";")) - 1
    comma = F.size(F.split(header, ",")) - 1
    delim = F.when(semi > comma, F.lit(";")).otherwise(F.lit(","))
    return per_file.select(
        "file", "size", "modified", delim.alias("delimiter"),
        F.split(header, F.when(semi > comma, F.lit(";")).otherwise(F.lit(","))).alias("columns"),
        (F.col("lines") - 1).alias("rows"))


def duplicate_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Byte-identical files: SHA-256 of each file's content, grouped.

    Uses the binary file source, which loads each file whole into one row, so
    files above 2 GB are out of its reach.
    """
    p = paths if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").load(p).select(
        "path", "length", F.sha2("content", 256).alias("sha256"))
    groups = files.groupBy("sha256").agg(F.sort_array(F.collect_list("path")).alias("paths"),
                                         F.first("length").alias("length"))
    return groups.where(F.size("paths") > 1)
