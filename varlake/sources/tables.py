"""Readers for the named Parquet tables of a data folder, and lookup sides written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def written_side(df: DataFrame, name: str) -> DataFrame:
    """A lookup side derived from a large table (dates per region, first runs per table-date), written
    under the shared checkpoint folder and read back.

    The large table is read for it once, and a retry after a lost executor restarts from the written
    rows. Their size is known when the join is planned, so Spark broadcasts them if they are small and
    shuffles otherwise. Without a checkpoint folder the side stays a plan.
    """
    from varlake.sources.scratch import has_checkpoint_root, materialize

    return materialize(df.sparkSession, df, name) if has_checkpoint_root(df.sparkSession) else df
