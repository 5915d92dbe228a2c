"""Jobs written as Spark SQL over named views, and result ordering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.operators.catalog import summary, tracked_dates
from varlake.plans.params import TRACKED_TABLE
from varlake.plans.variance_jobs import metrics_table, two_date_compare_all_groups
from varlake.sources.tables import read_table


def run_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Registers each DataFrame under its name and runs ``sql`` (common table expressions welcome)
    with ``args`` bound as named parameters (``:name``), never pasted into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


DAILY_TOTALS_QUERY = """
WITH clean AS (
  SELECT region, eod_date,
         nanvl(calc_node_raw_hours, NULL) AS raw_hours,
         nanvl(model_cpu_hours, NULL) AS model_cpu_hours,
         nanvl(security_count_thousands, NULL) AS security_thousands
  FROM batch_metrics
),
totals AS (
  SELECT region, eod_date, COUNT(*) AS rows,
         SUM(raw_hours) AS raw_hours, SUM(model_cpu_hours) AS model_cpu_hours,
         SUM(security_thousands) AS security_thousands
  FROM clean
  GROUP BY region, eod_date
)
SELECT * FROM totals
"""
"""Per region and date: rows and measure sums, NaN counted as NULL."""


def scan_named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table registered as ``batch_metrics`` and queried with SQL and CTEs: daily
    totals per region."""
    return run_sql(spark, {"batch_metrics": metrics_table(spark, data_dir)}, DAILY_TOTALS_QUERY)


def sort_rows(df: DataFrame, order: list[tuple[str, str]]) -> DataFrame:
    """Orders rows by ``(column, "asc" | "desc")`` pairs, NULL last in either direction."""
    cols: list[Column] = [
        F.asc_nulls_last(c) if direction == "asc" else F.desc_nulls_last(c) for c, direction in order
    ]
    return df.orderBy(*cols)


def sort_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three result tables in reading order, one after the other: the groups compared (by group), the
    catalog's partitions (latest date first) and its dates for one table (earliest first); NULL last."""
    catalog = read_table(spark, data_dir, "file_catalog")
    tables = {
        "groups": two_date_compare_all_groups(spark, data_dir).selectExpr("parameter_group", "NULL AS table_name", "region", "NULL AS eod_date"),
        "partitions": summary(catalog).selectExpr("NULL AS parameter_group", "table_name", "region", "eod_date"),
        "dates": tracked_dates(catalog, TRACKED_TABLE).selectExpr("NULL AS parameter_group", "NULL AS table_name", "NULL AS region", "eod_date"),
    }
    parts = [df.select(F.lit(k).alias("place"), F.lit(name).alias("result"), "*") for k, (name, df) in enumerate(tables.items())]
    days = F.datediff("eod_date", F.lit("1970-01-01"))
    together = reduce(DataFrame.union, parts).withColumn("order", F.when(F.col("result") == "partitions", -days).otherwise(days))
    order = [(c, "asc") for c in ("place", "parameter_group", "order", "table_name", "region")]
    return sort_rows(together, order).drop("place", "order")
