"""Sums per workload key, kept up to date as files of the metrics table come, change and go.

The state holds every file's own sums per key. A run compares the listed files with those it knows,
reads only new and resized ones, and leaves out the sums of files that were replaced or are gone. Totals
are sums over files, so they need no metric rows, and a file's part can be taken out exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import measure_value
from varlake.sources.files import read_files
from varlake.sources.scratch import materialize
from varlake.sources.versions import publish, read_version

STEMS = [m.stem for m in MEASURES]
FILE_ROWS = T.StructType([T.StructField(c, t) for c, t in [*((k, T.StringType()) for k in KEYS), *((m.column, T.DoubleType()) for m in MEASURES)]])
"""What is read from a metrics file."""
FILES = T.StructType([T.StructField(c, t) for c, t in (("file_name", T.StringType()), ("file_size", T.LongType()), ("region", T.StringType()), ("eod_date", T.DateType()))])
SUMS = T.StructType([FILES["file_name"], *[T.StructField(k, T.StringType()) for k in KEYS], T.StructField("rows", T.LongType()), *[T.StructField(s, T.DoubleType()) for s in STEMS]])
DATES = T.StructType([FILES["region"], FILES["eod_date"], T.StructField("changed_run", T.LongType())])


def update_rollup(spark: SparkSession, path: str, storage: DataFrame, run: int, locate: Callable | None = None) -> DataFrame:
    """Brings the state at ``path`` in step with ``storage``, the metrics files now stored, and returns the files read.

    ``storage`` has ``file_name``, ``file_size``, ``region`` and ``eod_date``; ``run`` is on record for every region
    and date of which a file appeared, changed size or vanished. The new state is published as a whole, and
    without any change none is. ``locate`` maps listed names to paths, for a copy of the lake.
    """
    read = lambda name, schema: read_version(spark, path, name, schema)
    files, sums, dates = read("files", FILES), read("sums", SUMS), read("dates", DATES)
    stored = materialize(spark, storage.select(*FILES.names), "stored-files").alias("new")  # one listing, whatever comes meanwhile
    states = stored.join(files.alias("old"), F.col("new.file_name") == F.col("old.file_name"), "full")
    changed = ~F.col("new.file_size").eqNullSafe(F.col("old.file_size"))
    changes = materialize(spark, states.where(changed).select(*[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in FILES.names], F.col("new.file_name").isNotNull().alias("stored")), "changed-files")
    due = changes.where("stored").drop("stored")
    if not changes.limit(1).count():
        return due

    name = F.col("file_name")
    rows = read_files(due.select((locate(name) if locate else name).alias("path"), "file_size", "file_name"), FILE_ROWS)
    own = rows.groupBy("file_name", *KEYS).agg(F.count("*").alias("rows"), *[F.sum(measure_value(rows, m.column)).alias(m.stem) for m in MEASURES])
    stamped = changes.select("region", "eod_date").distinct().withColumn("changed_run", F.lit(run).cast("long"))
    publish(spark, path, {
        "sums": sums.join(changes, "file_name", "left_anti").select(*SUMS.names).unionByName(own),
        "dates": dates.join(stamped, ["region", "eod_date"], "left_anti").unionByName(stamped),
        "files": stored.select(*FILES.names),
    })
    return due


def rollup_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per region, date and workload key: ``rows``, the sums of the three measures (NULL if no row has a value), and
    ``changed_run``, the last run that found a file of that region and date changed."""
    files = read_version(spark, path, "files", FILES).select("file_name", "region", "eod_date")
    sums = read_version(spark, path, "sums", SUMS).join(files, "file_name")
    totals = sums.groupBy("region", "eod_date", *KEYS).agg(*[F.sum(c).alias(c) for c in ("rows", *STEMS)])
    return totals.join(read_version(spark, path, "dates", DATES), ["region", "eod_date"]).select("region", "eod_date", *KEYS, "rows", *STEMS, "changed_run")
