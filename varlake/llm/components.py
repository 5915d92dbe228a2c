"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``; one orderable type): the root
    is the smallest node reachable.

    Alternates two steps until the links stop changing: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Each step is a grouped aggregate and a join, its
    result is written to the checkpoint folder, and the number of rounds grows with the logarithm
    of the longest chain. Only the count of links and a checksum reach Spark's driver.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(spark, links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # larger neighbours go to the smallest node around; the node itself counts as one
        around = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        large = materialize(spark, large.distinct(), "links")
        # every node then keeps one link, to its smallest neighbour, which takes over the others
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = materialize(spark, small.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
