"""Bloom filters per file and column, for equality where minimum and maximum rule out little.

Bounds of an account column span nearly all accounts in every file. A filter remembers which values a
file holds, in about 11 bits each: it never forgets one, and takes under one in a hundred for held by mistake.

A filter is one or more bitmaps of fixed size; each value sets bits in one of them, chosen by its hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.operators import catalog as cat
from varlake.sources.files import read_files
from varlake.sources.tables import written_side

BITMAP_BITS = 8 * 4096
"""Bits of what ``bitmap_construct_agg`` returns."""
VALUES_PER_BITMAP = 3_000
HASHES = 7


def _positions(value: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(k), value), F.lit(BITMAP_BITS)) for k in range(HASHES)]


def _bitmap_of(value: Column, bitmaps: Column) -> Column:
    return F.pmod(F.xxhash64(value), bitmaps)


def value_filters(rows: DataFrame, column: str) -> DataFrame:
    """Filters of the values of ``column``, compared as text, per ``file_name`` and ``file_size`` of ``rows``.

    One row per bitmap: ``file_name``, ``file_size``, ``column_name``, ``bitmaps`` (how many the file has), ``bitmap``
    (its number) and ``bits``. A file with nothing but NULLs has one row without bits. ``rows`` are read here, once.
    """
    file = ["file_name", "file_size"]
    values = written_side(rows.select(*file, F.col(column).cast("string").alias("value")).distinct(), "file-values")
    sizes = values.groupBy(*file).agg(F.ceil(F.count("value") / VALUES_PER_BITMAP).alias("bitmaps"))
    placed = values.where(F.col("value").isNotNull()).join(sizes, file)
    bits = placed.select(*file, _bitmap_of(F.col("value"), F.col("bitmaps")).alias("bitmap"), F.explode(F.array(*_positions(F.col("value")))).alias("bit"))
    filled = bits.groupBy(*file, "bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return sizes.join(filled, file, "left").select(*file, F.lit(column).alias("column_name"), "bitmaps", "bitmap", "bits")


def index_files(files: DataFrame, field: T.StructField) -> DataFrame:
    """Filters of one column of the given files (``path``, ``file_name``, ``file_size``), of which nothing else is read."""
    sized = files.select("path", "file_name", F.col("file_size").alias("size"))
    return value_filters(read_files(sized, T.StructType([field])).withColumnRenamed("size", "file_size"), field.name)


def _may_hold(value: str) -> Column:
    """Whether a row of :func:`value_filters` admits ``value``."""
    set_bits = []
    for position in _positions(F.lit(value)):
        byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        set_bits.append(F.getbit(byte, (position % 8).cast("int")) == 1)
    return reduce(Column.__and__, set_bits, F.col("bitmap") == _bitmap_of(F.lit(value), F.nullif("bitmaps", F.lit(0))))


def files_that_may_hold(files: DataFrame, filters: DataFrame, column: str, values: list[str]) -> DataFrame:
    """The ``files`` (``file_name``, ``file_size``) that can hold any of ``values`` in ``column``.

    A file without a filter, or of another size than when its filter was made, is always among them.
    """
    admits = reduce(Column.__or__, [F.coalesce(_may_hold(v), F.lit(False)) for v in values], F.lit(False))
    known = filters.where(F.col("column_name") == F.lit(column)).groupBy("file_name", "file_size").agg(F.max(admits).alias("_may_hold"))
    return files.join(known, ["file_name", "file_size"], "left").where(F.coalesce("_may_hold", F.lit(True))).select(*files.columns)


def skipping_report(catalog: DataFrame, filters: DataFrame, column: str, values: list[str]) -> DataFrame:
    """One row: the number of ``files``, and the shares of them that filters and that bounds alone let a query of ``values`` skip."""
    files = cat.chosen_row_groups(catalog).select("file_name", "file_size")
    by_bounds = reduce(DataFrame.union, [cat.chosen_files(catalog, (column, "=", v)) for v in values]).distinct()
    marked = files.join(files_that_may_hold(files, filters, column, values).select("file_name", F.lit(1).alias("f")), "file_name", "left")
    marked = marked.join(by_bounds.withColumn("b", F.lit(1)), "file_name", "left")
    share = lambda c: F.coalesce(1 - F.count(c) / F.nullif(F.count("*"), F.lit(0)), F.lit(0.0))
    return marked.agg(F.count("*").alias("files"), share("f").alias("skipped_by_filters"), share("b").alias("skipped_by_bounds"))
