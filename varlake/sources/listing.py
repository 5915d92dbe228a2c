"""Object listings of the lake and the data files they describe.

A listing is a table of ``(file_name, file_size)`` rows, either read live from storage
(:func:`list_objects`) or taken from stored listing runs (:func:`listing_run`). Data files are
non-empty ``.parquet`` objects whose path holds ``region=<r>`` and a valid ``eod_date=<d>`` (or
``eod-date=<d>``) directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.functions.paths import eod_date_of, is_data_file, region_of, table_of


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` with its size: ``file_name``, ``file_size``.

    Uses the ``binaryFile`` source for its listing only; ``content`` is never selected, so no object
    is read. Paths keep the form Spark lists them in, which its readers accept back. The source
    leaves zero-byte objects out.
    """
    objects = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return objects.select(F.col("path").alias("file_name"), F.col("length").alias("file_size"))


def listing_run(listing: DataFrame, run: int | None = None) -> DataFrame:
    """Objects of one stored listing run (all runs when ``run`` is None), repeated rows collapsed.

    Rows equal in ``file_name`` and ``listing_run`` are copies, so one of each is kept.
    """
    rows = listing if run is None else listing.where(F.col("listing_run") == F.lit(run))
    return rows.dropDuplicates(["file_name", "listing_run"])


def with_table(objects: DataFrame, root: str) -> DataFrame:
    """Adds ``table_name``: the first path segment below the lake root."""
    return objects.withColumn("table_name", table_of(F.col("file_name"), root))


def data_files(objects: DataFrame, root: str) -> DataFrame:
    """Data files among listed objects, tagged with table, decoded region and date from the path.

    Keeps every input column and adds ``table_name``, ``region`` and ``eod_date``.
    """
    path = F.col("file_name")
    files = objects.where(is_data_file(path, F.col("file_size")))
    return files.withColumns(
        {"table_name": table_of(path, root), "region": region_of(path), "eod_date": eod_date_of(path)}
    )


def stored_data_files(listing: DataFrame, root: str, run: int) -> DataFrame:
    """Data files of one stored listing run: file_name, file_size, table_name, region, eod_date."""
    files = data_files(listing_run(listing, run), root)
    return files.select("file_name", "file_size", "table_name", "region", "eod_date")
