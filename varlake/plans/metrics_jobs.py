"""Scheduled checks, histories and sizing statistics over the ``batch_metrics`` table.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varlake.operators import approx, capacity, history, quality
from varlake.operators.unusual import unusual_values
from varlake.plans.params import ALL_REGIONS, CAPACITY_DAYS
from varlake.plans.variance_jobs import comparison_flags, metrics_table
from varlake.sources.metrics import path_partitions
from varlake.sources.scratch import materialize
from varlake.sources.tables import read_table


def metrics_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the metric rows: writes the quarantined rows with their reasons (to a fresh folder of
    the shared checkpoint folder), passes the clean rows on as a table beside them, and returns the
    problems counted per region, date and reason, read from the written quarantine.
    """
    from varlake.sources.scratch import scratch_path

    check = quality.check_metrics(metrics_table(spark, data_dir))
    path = scratch_path(spark, "checked-metrics")
    quality.write_check(check, f"{path}/quarantine", f"{path}/clean")
    return quality.quarantine_counts(spark.read.parquet(f"{path}/quarantine"))


def metrics_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and date: rows, rows loaded two or more days after the date, last load time."""
    return quality.late_rows(metrics_table(spark, data_dir))


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of stored report requests that should not run as they are.

    Findings and runnable requests are written apart, as two tables of a fresh folder of the shared
    checkpoint folder; the findings are returned."""
    from varlake.sources.scratch import scratch_path

    requests, path = read_table(spark, data_dir, "run_requests"), scratch_path(spark, "checked-requests")
    quality.request_findings(requests, metrics_table(spark, data_dir)).write.parquet(f"{path}/findings")
    findings = spark.read.parquet(f"{path}/findings")
    quality.runnable_requests(requests, findings).write.parquet(f"{path}/runnable")
    return findings


def group_move_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per region and group with the change from the previous stored date."""
    return history.group_history(metrics_table(spark, data_dir))


def model_cpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPU hours and instances per model with the change from the previous stored date."""
    return history.model_cpu_history(metrics_table(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct workload keys per region and date."""
    return approx.distinct_keys(metrics_table(spark, data_dir))


def approx_delta_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of absolute raw-hour changes per region, over all paired keys."""
    return approx.delta_quantiles(comparison_flags(metrics_table(spark, data_dir), ALL_REGIONS))


def approx_model_cpu_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail CPU hours per model."""
    return approx.model_cpu_quantiles(metrics_table(spark, data_dir))


def scan_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and snapshot date read from each distinct source file path."""
    return path_partitions(metrics_table(spark, data_dir))


def capacity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and CPU quantiles over the last 7 and 30 days of every region and date, from daily summaries written once."""
    summaries = materialize(spark, capacity.daily_summaries(metrics_table(spark, data_dir)), "daily-summaries")
    return capacity.window_summaries(summaries, CAPACITY_DAYS, {"p50": 0.5, "p95": 0.95})


def variance_unusual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals that stray from their own key's history."""
    return unusual_values(metrics_table(spark, data_dir))
