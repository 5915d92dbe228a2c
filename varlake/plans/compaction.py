"""Rewriting a table's many small files into few, ordered so that queries skip more of them.

New files go to a folder of their own beside the old ones. Readers find files through the catalog, and the
catalog changes in one step, from a version with the old files to one with the new. So a reader sees one or
the other, and a stop on the way loses nothing. The old files stay until the storage's retention rules remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.plans import catalog_sync
from varlake.sources.files import read_files
from varlake.sources.scratch import materialize

ROWS_PER_FILE = 1_000
FOLDER = "compacted-"
"""Start of the folder names below a table that hold compacted files."""
PARTITION = ["region", "eod_date"]


def _numbered(spark: SparkSession, rows: DataFrame, order: list, rows_per_file: int) -> DataFrame:
    """``rows`` with ``file_no``, the place of their new file in their partition, counted in ``order``.

    Rows are sorted across all tasks and counted per task, so a large partition isn't numbered by one task.
    """
    placed = rows.repartitionByRange(*PARTITION, *order).sortWithinPartitions(*PARTITION, *order)
    placed = materialize(spark, placed.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("_at", 33).alias("_task")
    pieces = placed.groupBy(*PARTITION, task).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy(*PARTITION).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = pieces.select(*PARTITION, "_task", (before - F.col("_first")).alias("_shift"))
    file_no = F.floor((F.col("_at") + F.col("_shift")) / rows_per_file).alias("file_no")
    return placed.withColumn("_task", task).join(starts, [*PARTITION, "_task"]).select(*rows.columns, file_no, "_at")


def compact(
    spark: SparkSession, storage: DataFrame, catalog_path: str, lake_root: str, table: str, schema: T.StructType, order_by: str, unique: str,
    rows_per_file: int = ROWS_PER_FILE, locate: Callable | None = None,
) -> DataFrame:
    """Compacts every region and date of ``table`` that holds a file no compaction wrote, and publishes the catalog.

    ``storage`` lists the data files now stored, of which those with other sizes than catalogued count too. Rows are
    ordered by ``order_by``, NULL last, then by ``unique``. Returns one row per new file: ``region``, ``eod_date``, ``file_no``,
    ``rows``, ``min_value`` and ``max_value`` of ``order_by``, and ``old_files``, how many files with rows the partition had.
    ``locate`` maps listed names to paths, for a copy of the lake.
    """
    files = storage.where(F.col("table_name") == F.lit(table))
    due = files.where(~F.col("file_name").contains(f"/{FOLDER}")).select(*PARTITION).distinct()
    old = materialize(spark, files.join(due, PARTITION, "left_semi").select("file_name", "file_size", *PARTITION), "old-files")
    name = F.col("file_name")
    # written first, as finding the ranges to sort by takes a pass over all rows: each small file is opened once
    rows = materialize(spark, read_files(old.withColumn("path", locate(name) if locate else name), schema), "old-rows")
    numbered = materialize(spark, _numbered(spark, rows, [F.asc_nulls_last(order_by), F.col(unique)], rows_per_file), "numbered-rows")
    had = numbered.groupBy(*PARTITION).agg(F.count_distinct("file_name").alias("old_files"))
    made = numbered.groupBy(*PARTITION, "file_no").agg(F.count("*").alias("rows"), F.min(order_by).alias("min_value"), F.max(order_by).alias("max_value"))
    report = made.join(had, PARTITION).select(*PARTITION, "file_no", "rows", "min_value", "max_value", "old_files")
    if not old.limit(1).count():
        return report

    # a task gets whole files, in order, and starts the next one after as many rows as a file holds
    target = f"{lake_root.rstrip('/')}/{table}/{FOLDER}{uuid.uuid4().hex[:12]}"
    whole = numbered.repartitionByRange(*PARTITION, "file_no").sortWithinPartitions(*PARTITION, "file_no", "_at")
    whole.select(*schema.names, *PARTITION).write.option("maxRecordsPerFile", rows_per_file).partitionBy(*PARTITION).parquet(target)
    new = catalog_sync.data_files(catalog_sync.list_objects(spark, target), catalog_sync.qualified(spark, lake_root))
    catalog_sync.replace_files(spark, catalog_path, old.select("file_name"), materialize(spark, catalog_sync.footer_rows(spark, new), "new-file-rows"))
    return report
