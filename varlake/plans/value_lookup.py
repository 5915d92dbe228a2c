"""Fetching all rows of given values of one column, such as accounts, from the files that can hold them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.functions.paths import eod_date_of, region_of
from varlake.operators import catalog as cat
from varlake.operators.value_filters import files_that_may_hold, skipping_report
from varlake.sources.files import read_files
from varlake.sources.scratch import materialize


def look_up_values(
    spark: SparkSession, catalog: DataFrame, filters: DataFrame, table: str, column: str, values: list[str], schema: T.StructType, report_path: str, locate: Callable | None = None
) -> DataFrame:
    """Rows of all catalogued files of ``table`` whose ``column``, as text, is exactly one of ``values``.

    Only files that :func:`files_that_may_hold` leaves are read, each once. The share of files skipped is written
    to ``report_path``, beside what minimum and maximum alone would have skipped. Rows have the columns of ``schema``,
    ``file_name``, ``region`` and ``eod_date``. ``locate`` maps catalogued names to paths, for a copy of the lake.
    """
    own = cat.filter_partitions(catalog, table)
    skipping_report(own, filters, column, values).write.mode("overwrite").parquet(report_path)
    name = F.col("file_name")
    files = files_that_may_hold(cat.chosen_row_groups(own).select("file_name", "file_size"), filters, column, values)
    files = files.select("file_name", "file_size", (locate(name) if locate else name).alias("path"), region_of(name).alias("region"), eod_date_of(name).alias("eod_date"))
    return read_files(materialize(spark, files, "chosen-files"), schema).where(F.col(column).cast("string").isin(values))
