"""CSV exports of report tables.

Each table becomes a folder of CSV part files with a header row, replacing earlier output. Tables
bounded by a top-k are written as one part; the flagged table keeps its partitioning so writing it
stays parallel at any size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"
"""Stands for NULL. A text that is this, or this after more backslashes, is written with one backslash more."""
LIKE_NULL = r"^\\+N$"
# Fields come back as they were: white space kept, quotes doubled, line breaks inside quotes, empty text apart from NULL.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": NULL_TEXT}


def write_partitioned(df: DataFrame, path: str, columns: tuple[str, ...], dynamic: bool = False) -> None:
    """Writes ``df`` as Parquet partitioned by ``columns``, replacing earlier output.

    Rows of an output partition are brought together, so small partitions are one file each; Spark
    splits those that are large by their measured size, over as many tasks as they need. With
    ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df.hint("rebalance", *columns).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


@dataclass(frozen=True)
class CsvTable:
    name: str
    frame: DataFrame
    single_file: bool = False
    skip_when_empty: bool = False


WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Writes ``df`` as CSV with a header, replacing earlier output at ``path``."""
    marked = _with_texts(df, lambda c: F.when(c.rlike(LIKE_NULL), F.concat(F.lit("\\"), c)).otherwise(c))
    out = marked.coalesce(1) if single_file else marked
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` (typed when ``schema`` is given)."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=True)
    if schema is not None:
        reader = reader.schema(schema)
    return _with_texts(reader.csv(path), lambda c: F.when(c.rlike(LIKE_NULL), F.substring(c, 2, 1 << 30)).otherwise(c))


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every text column changed."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_tables(spark: SparkSession, tables: list[CsvTable], out_dir: str) -> DataFrame:
    """Writes each table to ``<out_dir>/<name>`` and returns one row per written table: its name,
    its data rows (read back from what was written) and its number of columns.

    A table marked ``skip_when_empty`` is not written when it has no rows.
    """
    written = []
    for t in tables:
        if t.skip_when_empty and t.frame.limit(1).count() == 0:
            continue
        path = f"{out_dir.rstrip('/')}/{t.name}"
        write_csv(t.frame, path, t.single_file)
        rows = read_csv(spark, path, t.frame.schema).count()
        written.append((t.name, rows, len(t.frame.columns)))
    return spark.createDataFrame(written, WRITTEN_SCHEMA)
