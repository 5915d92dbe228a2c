"""Distinct keys and CPU quantiles over any range of dates, from one stored summary per region and date.

Sketches of single dates merge into those of a range, so a range costs a few small rows and no metric
rows, and a key active on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import CPU, KEYS
from varlake.functions.expr import any_null, measure_value

KEY_BITS = 14
"""Logarithm of the registers that count keys; a standard error under 1%."""
QUANTILE_SIZE = 2_000
"""Size of the quantile sketches; ranks are off by about 0.2%."""


def daily_summaries(metrics: DataFrame) -> DataFrame:
    """Per region and date: ``rows``, ``cpu_values`` (rows with a CPU value), and sketches of the complete keys and of the CPU hours."""
    key = F.when(~any_null(KEYS), F.xxhash64(F.struct(*KEYS)))
    cpu = measure_value(metrics, CPU.column)
    return metrics.groupBy("region", "eod_date").agg(
        F.count("*").alias("rows"),
        F.count(cpu).alias("cpu_values"),
        F.hll_sketch_agg(key, F.lit(KEY_BITS)).alias("keys"),
        F.kll_sketch_agg_double(cpu, F.lit(QUANTILE_SIZE)).alias("cpu"),
    )


def window_summaries(summaries: DataFrame, days: tuple[int, ...], probs: dict[str, float]) -> DataFrame:
    """For every region and date of ``summaries`` and each number of ``days`` up to that date: the exact ``rows``,
    ``approx_keys`` and the CPU quantiles named in ``probs`` (NULL without any value). Dates without rows add nothing."""
    lengths = F.explode(F.array(*[F.lit(d) for d in days])).alias("days")
    ends = summaries.select("region", "eod_date", lengths)
    covered = ends.select("*", F.explode(F.sequence(F.date_sub("eod_date", F.col("days") - 1), F.col("eod_date"))).alias("day"))
    parts = covered.join(summaries.withColumnRenamed("eod_date", "day"), ["region", "day"])
    merged = parts.groupBy("region", "eod_date", "days").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
        F.sum("cpu_values").alias("cpu_values"),
        F.expr("kll_merge_agg_double(cpu) FILTER (WHERE cpu_values > 0)").alias("cpu"),
    )
    quantile = lambda p: F.when(F.col("cpu_values") > 0, F.kll_sketch_get_quantile_double("cpu", F.lit(p)))
    return merged.select("region", "eod_date", "days", "rows", "approx_keys", *[quantile(p).alias(name) for name, p in probs.items()])
