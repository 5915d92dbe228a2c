"""Shared scratch locations for intermediate tables.

Jobs that cut lineage or stage data write under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach. On a cluster that is never
a machine-local temporary folder; only a local-mode session with no folder set gets one of its own.
Each call gets a fresh sub-folder, so concurrent runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder, or runs in local mode, where
    :func:`checkpoint_root` can name one."""
    return bool(_configured_root(spark)) or _is_local(spark)


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir``).

    When neither is set and the session runs in local mode, where every executor thread shares this
    machine's file system, a new temporary folder becomes the session's checkpoint folder. On a
    cluster an unset folder is an error: a machine-local folder is not shared.
    """
    root = _configured_root(spark)
    if not root and _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="varlake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder for intermediate tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/varlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    Cuts lineage so that later stages, and retries after a lost executor, restart from the written
    table instead of recomputing the whole plan.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
