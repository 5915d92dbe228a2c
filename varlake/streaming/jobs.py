"""Structured Streaming versions of the daily totals, the variance flags and the listing history.

Each job reads Parquet files as they land in a folder (oldest first, ``files_per_trigger`` at a
time), keeps running aggregates in Spark's checkpointed state store and publishes every
micro-batch's updated groups into a :class:`VersionedTable`. No watermark is set: late rows are
never dropped, they update their group. Progress lives in the checkpoint folder, so a stopped job
resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import measure_value
from varlake.operators import variance
from varlake.operators.pairing import pair_snapshots, tag_sides
from varlake.plans.params import DAILY, Comparison
from varlake.streaming.state_table import VersionedTable

TOTALS_KEYS = ("region", "eod_date")
FLAG_KEYS = ("region", *KEYS, "_unpaired_side")
HISTORY_KEYS = ("file_name",)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int = 8) -> DataFrame:
    """Parquet files landing under ``source_dir`` (any depth) as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def _start(updates: DataFrame, table: VersionedTable, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(table.merge_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def snapshot_totals_updates(stream: DataFrame) -> DataFrame:
    """Running rows and measure sums per region and date (NaN counted as NULL)."""
    return stream.groupBy(*TOTALS_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(measure_value(stream, m.column)).cast("double").alias(m.stem) for m in MEASURES],
    )


def start_snapshot_totals(
    spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, files_per_trigger: int = 8,
) -> StreamingQuery:
    """Keeps per-region daily totals of metric rows current as files arrive."""
    updates = snapshot_totals_updates(file_stream(spark, source_dir, schema, files_per_trigger))
    return _start(updates, VersionedTable(spark, output_dir, TOTALS_KEYS), checkpoint_dir, available_now)


def read_snapshot_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    table = VersionedTable(spark, output_dir, TOTALS_KEYS).read()
    return table.select(*TOTALS_KEYS, "rows", *(m.stem for m in MEASURES))


def start_variance_flags(
    spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str, output_dir: str,
    c: Comparison = DAILY, available_now: bool = True, files_per_trigger: int = 8,
) -> StreamingQuery:
    """Keeps one comparison's paired sums current as metric rows of its two dates arrive; every
    arriving row updates its key, so flags appear, change or vanish."""
    stream = file_stream(spark, source_dir, schema, files_per_trigger)
    pairs = pair_snapshots(tag_sides(stream, c.baseline_date, c.compare_date, c.region), keep_unpaired_side=True)
    return _start(pairs, VersionedTable(spark, output_dir, FLAG_KEYS), checkpoint_dir, available_now)


def read_variance_flags(spark: SparkSession, output_dir: str, c: Comparison = DAILY) -> DataFrame:
    """The flagged keys of the latest published pair sums."""
    pairs = VersionedTable(spark, output_dir, FLAG_KEYS).read().drop("_unpaired_side")
    return variance.flagged_variances(pairs, c.pct_threshold, c.thresholds)


def listing_history_updates(stream: DataFrame) -> DataFrame:
    """Per object: first and last run listing it, its size in the last run and its distinct sizes.

    Repeated listing rows change none of these, so copies need no separate removal.
    """
    agg = stream.groupBy("file_name").agg(
        F.min("listing_run").alias("first_run"),
        F.max("listing_run").alias("last_run"),
        F.max_by("file_size", "listing_run").alias("last_size"),
        F.collect_set("file_size").alias("_sizes"),
    )
    return agg.select("file_name", "first_run", "last_run", "last_size", F.size("_sizes").cast("long").alias("versions"))


def start_listing_history(
    spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str, output_dir: str,
    available_now: bool = True, files_per_trigger: int = 1,
) -> StreamingQuery:
    """Follows listing results as they land and keeps each object's history."""
    updates = listing_history_updates(file_stream(spark, source_dir, schema, files_per_trigger))
    return _start(updates, VersionedTable(spark, output_dir, HISTORY_KEYS), checkpoint_dir, available_now)


def read_listing_history(spark: SparkSession, output_dir: str) -> DataFrame:
    return VersionedTable(spark, output_dir, HISTORY_KEYS).read()
