"""Streaming jobs: fed in arrival order, stopped and restarted, they equal the batch results."""

from __future__ import annotations

import os

import support
from expected_variance import Metrics
from pyspark.sql import functions as F

from varlake.plans import variance_jobs
from varlake.streaming import jobs


def feed(spark, df, step_col, folder, steps):
    """Writes the rows of ``steps`` as files, older steps with older modification times."""
    part = df.where(F.col(step_col).isin(steps))
    part.repartition(step_col).write.mode("append").partitionBy(step_col).parquet(folder)
    base = 1_700_000_000
    for dirpath, _, files in os.walk(folder):
        step = os.path.basename(dirpath).split("=", 1)[-1]
        ordered = sorted(str(s) for s in steps)
        if step in ordered:
            for f in files:
                if f.endswith(".parquet"):
                    t = base + ordered.index(step)
                    os.utime(os.path.join(dirpath, f), (t, t))


def run_twice(spark, df, step_col, start, workdir):
    steps = sorted(r[0] for r in df.select(step_col).distinct().collect())
    source, checkpoint, output = (os.path.join(workdir, n) for n in ("source", "checkpoint", "out"))
    schema = df.drop(step_col).schema
    for phase in (steps[: len(steps) // 2], steps[len(steps) // 2 :]):
        feed(spark, df, step_col, source, phase)
        start(spark, source, schema, checkpoint, output).awaitTermination()
    # a further run finds nothing new and changes nothing
    start(spark, source, schema, checkpoint, output).awaitTermination()
    return output


def test_totals_stream_equals_batch(spark, workdir):
    data = support.data_dir("sf0.001")
    metrics = variance_jobs.metrics_table(spark, data).withColumn("_day", F.to_date("loaded_at"))
    output = run_twice(spark, metrics, "_day", jobs.start_snapshot_totals, workdir)
    from varlake.plans import metrics_sql

    support.assert_same(jobs.read_snapshot_totals(spark, output), support.duckdb_views(data), metrics_sql.DAILY_TOTALS_SQL)


def test_flags_stream_equals_batch(spark, workdir):
    data = support.data_dir("odd")
    metrics = variance_jobs.metrics_table(spark, data).withColumn("_day", F.to_date("loaded_at"))
    output = run_twice(spark, metrics, "_day", jobs.start_variance_flags, workdir)
    support.assert_rows(jobs.read_variance_flags(spark, output), [m.row() for m in Metrics(data).flagged()])


def test_listing_history_stream(spark, workdir):
    data = support.data_dir("sf0.001")
    listing = spark.read.parquet(os.path.join(data, "lake_listing.parquet")).withColumn("_run", F.col("listing_run"))
    output = run_twice(spark, listing, "_run", jobs.start_listing_history, workdir)
    from varlake.plans import lake_sql

    support.assert_same(jobs.read_listing_history(spark, output), support.duckdb_views(data), lake_sql.OBJECT_HISTORY_SQL)
