"""The end-to-end snapshot variance report.

Load the metrics tree, compare two snapshot dates in one region, flag large moves, rank the groups
and models behind them and write the report tables as CSV. The flagged table is written once to the
shared checkpoint folder and every roll-up reads it from there, so the scan, aggregation and join
run once and a lost executor does not send later stages back to the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varlake.operators import variance
from varlake.plans.params import DAILY, Comparison
from varlake.plans.variance_jobs import comparison_flagged, metrics_table
from varlake.sources.metrics import read_metrics_tree
from varlake.sources.scratch import materialize, scratch_path
from varlake.sources.sinks import CsvTable, write_tables

FLAGGED = "flagged_variances"
TOP_GROUPS = "top5_param_groups_weighted"
TOP_MODELS = "top5_models_cpu_variance"
SIGNED_SERIES = "weighted_param_variance_series"
STACKED_SERIES = "top5_param_groups_stacked_series"


@dataclass
class Report:
    """The tables of one variance report (all lazy DataFrames over the written flagged table)."""

    flagged: DataFrame
    top_groups: DataFrame
    top_models: DataFrame
    signed_series: DataFrame
    stacked_series: DataFrame

    def csv_tables(self) -> list[CsvTable]:
        return [
            CsvTable(FLAGGED, self.flagged),
            CsvTable(TOP_GROUPS, self.top_groups, single_file=True),
            CsvTable(TOP_MODELS, self.top_models, single_file=True, skip_when_empty=True),
            CsvTable(SIGNED_SERIES, self.signed_series, single_file=True),
            CsvTable(STACKED_SERIES, self.stacked_series, single_file=True),
        ]


def report_from_flagged(flagged: DataFrame, c: Comparison = DAILY) -> Report:
    """Roll-ups of a flagged-variance table: top groups, top models and the two chart series."""
    top = variance.top_groups(variance.group_scores(flagged), c.top_k)
    models = variance.top_models(variance.model_cpu(flagged), c.top_k)
    return Report(
        flagged=flagged,
        top_groups=top,
        top_models=models,
        signed_series=variance.signed_series(top, c.pct_threshold),
        stacked_series=variance.stacked_series(top),
    )


def build_report(spark: SparkSession, metrics: DataFrame, c: Comparison = DAILY) -> Report:
    """The report of one comparison over loaded metrics, with the flagged table materialized."""
    flagged = materialize(spark, comparison_flagged(metrics, c), "flagged")
    return report_from_flagged(flagged, c)


def run_variance_report(
    spark: SparkSession, parquet_root: str, out_dir: str, c: Comparison = DAILY
) -> tuple[Report, DataFrame]:
    """Reads the metrics tree under ``parquet_root`` (``eod-date=`` or ``eod_date=`` directories),
    builds the report and writes its tables under ``out_dir``, replacing earlier output.

    Returns the report and one row per written table (name, data rows, columns). The top-models
    table is not written when it is empty; every other table is written even when empty, with
    its header.
    """
    report = build_report(spark, read_metrics_tree(spark, parquet_root), c)
    return report, write_tables(spark, report.csv_tables(), out_dir)


def sink_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the standard report tables as CSV to a fresh folder of the shared checkpoint folder
    and returns, per written table, its name, data rows and columns."""
    report = build_report(spark, metrics_table(spark, data_dir), DAILY)
    tables = [t for t in report.csv_tables() if t.name in (FLAGGED, TOP_GROUPS, TOP_MODELS)]
    return write_tables(spark, tables, scratch_path(spark, "reports"))
