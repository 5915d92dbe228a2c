"""The end-to-end report: loading the metrics tree in both date spellings and the CSV outputs."""

from __future__ import annotations

import os

import pytest
import support
from expected_variance import Metrics, ranked, scores

from varlake.functions.columns import FLAGGED_COLUMNS, METRICS_COLUMNS
from varlake.plans import report, variance_jobs
from varlake.plans.params import Comparison
from varlake.sources.metrics import read_metrics_tree
from varlake.sources.sinks import read_csv


def write_tree(metrics, root, date_dir):
    data = metrics.withColumnRenamed("eod_date", date_dir)
    data.write.partitionBy("region", date_dir).parquet(root)


@pytest.fixture(scope="module")
def metrics(spark):
    return variance_jobs.metrics_table(spark, support.data_dir("sf0.001"))


@pytest.mark.parametrize("date_dir", ["eod-date", "eod_date"])
def test_tree_reads_back_whole(spark, metrics, workdir, date_dir):
    root = os.path.join(workdir, "tree")
    write_tree(metrics, root, date_dir)
    # made up for the test: side files a writer or a job marker leaves in the tree
    open(os.path.join(root, "_SUCCESS"), "w").close()
    open(os.path.join(root, "notes.txt"), "w").close()
    back = read_metrics_tree(spark, root).select(*METRICS_COLUMNS)
    assert support.multiset(support.spark_rows(back)) == support.multiset(support.spark_rows(metrics))


def test_tree_scan_prunes_partitions(spark, metrics, workdir):
    root = os.path.join(workdir, "tree")
    write_tree(metrics, root, "eod-date")
    pairs = variance_jobs.comparison_flagged(read_metrics_tree(spark, root))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "eod-date" in pruned and "region" in pruned
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_report_writes_and_round_trips(spark, metrics, workdir):
    root, out = os.path.join(workdir, "tree"), os.path.join(workdir, "out")
    write_tree(metrics, root, "eod-date")
    rep, written = report.run_variance_report(spark, root, out)
    by_name = {r.report: (r.rows, r.columns) for r in written.collect()}
    assert by_name[report.FLAGGED] == (rep.flagged.count(), len(FLAGGED_COLUMNS))
    flagged = Metrics(support.data_dir("sf0.001")).flagged()
    back = read_csv(spark, os.path.join(out, report.FLAGGED), rep.flagged.schema)
    support.assert_rows(back, [m.row() for m in flagged])
    top = read_csv(spark, os.path.join(out, report.TOP_GROUPS), rep.top_groups.schema)
    support.assert_rows(top, ranked(scores(flagged), 4, 5))
    # a rerun replaces the earlier output
    report.run_variance_report(spark, root, out)
    assert read_csv(spark, os.path.join(out, report.FLAGGED)).count() == rep.flagged.count()


def test_empty_report_keeps_headers(spark, metrics, workdir):
    out = os.path.join(workdir, "out")
    rep = report.build_report(spark, metrics, Comparison(region="nowhere"))
    from varlake.sources.sinks import write_tables

    written = {r.report for r in write_tables(spark, rep.csv_tables(), out).collect()}
    assert report.TOP_MODELS not in written and report.FLAGGED in written
    part = [f for f in os.listdir(os.path.join(out, report.FLAGGED)) if f.endswith(".csv")]
    with open(os.path.join(out, report.FLAGGED, part[0])) as handle:
        assert handle.readline().strip().split(",") == list(FLAGGED_COLUMNS)
