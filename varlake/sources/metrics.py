"""Reading the metrics tree ``<root>/region=<r>/eod-date=<yyyy-mm-dd>/*.parquet``.

Spark's partition discovery takes ``region`` and the date from the directory names, so filters on
them prune whole directories. The date directory may be spelled ``eod-date=`` or ``eod_date=``
(one spelling per tree); either way the output column is ``eod_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.functions.paths import eod_date_of, region_of

def read_metrics_tree(spark: SparkSession, root: str, data_schema: T.StructType | None = None) -> DataFrame:
    """Every ``.parquet`` file under ``root`` as one table with ``region`` and ``eod_date``.

    Side files (``_SUCCESS``, ``.crc``) are ignored. ``region`` keeps its exact case and is
    decoded from its escaped directory name. Partition types are fixed rather than inferred, so a
    region such as ``2024`` stays text.
    """
    date_dir = _date_directory(spark, root)
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    reader = reader.option("basePath", root)
    if data_schema is not None:
        fields = [f for f in data_schema.fields if f.name not in ("region", "eod_date", date_dir)]
        schema = T.StructType(fields + [T.StructField("region", T.StringType()), T.StructField(date_dir, T.DateType())])
        reader = reader.schema(schema)
    spark_conf = spark.conf
    previous = spark_conf.get("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
    spark_conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = reader.parquet(root)
    finally:
        spark_conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
    if date_dir != "eod_date":
        df = df.withColumnRenamed(date_dir, "eod_date")
    return df.withColumn("eod_date", F.col("eod_date").try_cast("date"))


def _date_directory(spark: SparkSession, root: str) -> str:
    """``eod-date`` or ``eod_date``: the spelling of the date directory below the first region.

    Only the first region directory is listed, through Hadoop's file system of the root's scheme.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("region="):
            for child in fs.listStatus(status.getPath()):
                child_name = child.getPath().getName()
                if child.isDirectory() and child_name.startswith(("eod-date=", "eod_date=")):
                    return child_name.split("=", 1)[0]
    return "eod_date"


def path_partitions(metrics: DataFrame, path_column: str = "source_file") -> DataFrame:
    """One row per distinct source file: its region and snapshot date read from the path.

    ``region`` is the decoded text after ``region=`` up to the next ``/``; ``eod_date`` is the
    ``yyyy-mm-dd`` after ``eod-date=`` or ``eod_date=``, NULL when absent or not a real date.
    """
    files = metrics.select(path_column).distinct()
    path = F.col(path_column)
    return files.select(path_column, region_of(path).alias("region"), eod_date_of(path).alias("eod_date"))
