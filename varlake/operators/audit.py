"""Checking the statistics that file skipping relies on against the rows that files hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.operators.catalog import typed_bound


def audit_statistics(catalog: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """How well the catalog describes some columns of its files, one row per file and column.

    ``rows`` carry their ``file_name``. Returns ``file_name``, ``column_name``, ``catalog_values`` (non-NULL
    values on record), ``held_values`` (those found) and ``outside_values``: values beyond all bounds on record,
    for which a query could skip the file that holds them. Values and bounds compare in the column's own
    type. A row group without a readable bound admits everything on that side; NaN has no place and is never
    outside. Catalog rows that repeat a row group must be cleaned first.

    The catalog becomes one row per file, so every row meets all of its bounds at once.
    """
    wanted = F.col("column_name").isin(columns)
    facts = []
    for k, column in enumerate(columns):
        own, dtype = F.col("column_name") == F.lit(column), rows.schema[column].dataType
        low, high = typed_bound(F.col("statistics_min"), dtype), typed_bound(F.col("statistics_max"), dtype, upper=True)
        groups = F.count(F.when(own, 1))
        facts.append(F.when(groups > 0, F.struct(
            F.coalesce(F.sum(F.when(own, F.col("num_values"))), F.lit(0)).alias("recorded"),
            F.when(F.count(F.when(own, low)) == groups, F.min(F.when(own, low))).alias("low"),
            F.when(F.count(F.when(own, high)) == groups, F.max(F.when(own, high))).alias("high"),
        )).alias(f"_{k}"))
    files = catalog.where(wanted).groupBy("file_name").agg(*facts)

    counts = []
    for k, column in enumerate(columns):
        value = F.col(f"r.{column}")
        outside = (value < F.col(f"_{k}.low")) | (value > F.col(f"_{k}.high"))
        if isinstance(rows.schema[column].dataType, (T.FloatType, T.DoubleType)):
            outside = outside & ~F.isnan(value)
        counts += [F.count(value).alias(f"held_{k}"), F.count(F.when(outside, 1)).alias(f"outside_{k}")]
    met = rows.select("file_name", *columns).alias("r").join(files, "file_name").groupBy("file_name").agg(*counts)

    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name.rpartition("_")[0] + "_values")
    found = [
        F.when(F.col(f"_{k}").isNotNull(), F.struct(F.lit(column).alias("column_name"), F.col(f"_{k}.recorded").alias("catalog_values"), count(f"held_{k}"), count(f"outside_{k}")))
        for k, column in enumerate(columns)
    ]
    return files.join(met, "file_name", "left").select("file_name", F.explode(F.array_compact(F.array(*found))).alias("f")).select("file_name", "f.*")
