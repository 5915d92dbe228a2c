"""A SparkSession configured for the jobs of this package.

The settings favour large inputs: adaptive execution re-plans joins and partition counts from
measured sizes, splits skewed join partitions and coalesces small ones; scans cut files into
256 MB splits; times are UTC. The checkpoint folder must be shared by all executors; a folder the
cluster already names in ``spark.checkpoint.dir`` is kept.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.showConsoleProgress": "false",
}


def session(
    app_name: str, checkpoint_dir: str | None = None, shuffle_partitions: int | None = None, **extra: str
) -> SparkSession:
    """A session with :data:`RECOMMENDED` settings and any ``extra`` settings, passed as
    ``**{"spark.some.key": "value"}``.

    The cluster's ``spark.checkpoint.dir`` wins; ``checkpoint_dir`` (a shared folder) is used only
    where the cluster names none. With neither, jobs that cut lineage raise an error on a cluster
    and use a temporary folder of their own in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    active = SparkSession.getActiveSession()
    configured = (active.conf.get("spark.checkpoint.dir", None) if active else None) or SparkConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark
