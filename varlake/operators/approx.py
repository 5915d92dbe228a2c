"""Approximate sizing statistics: distinct keys (HyperLogLog++) and quantiles (Greenwald-Khanna
sketches). Both aggregate partially on the map side and merge small sketches, so a hot group costs
no more than a cold one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import KEYS
from varlake.functions.expr import any_null, measure_value

DISTINCT_RSD = 0.01
"""Relative standard deviation of the distinct-key estimate."""
QUANTILE_ACCURACY = 10_000
"""Sketch accuracy: the rank error is at most about 1 / accuracy of the group size."""


def distinct_keys(metrics: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Approximate number of distinct keys per region and date present; keys with a NULL part
    are not counted."""
    complete_key = F.when(~any_null(keys), F.struct(*keys))
    return metrics.groupBy("region", "eod_date").agg(
        F.approx_count_distinct(complete_key, DISTINCT_RSD).alias("approx_keys")
    )


def quantiles(df: DataFrame, by: tuple[str, ...], value, probs: dict[str, float], count_name: str) -> DataFrame:
    """Per ``by`` group: the exact row count and approximate quantiles of ``value``."""
    names = list(probs)
    sketch = F.percentile_approx(value, [probs[n] for n in names], QUANTILE_ACCURACY)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), sketch.alias("_q"))
    return agg.select(*by, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def model_cpu_quantiles(metrics: DataFrame) -> DataFrame:
    """Median and tail CPU hours per model over all rows with a model and a CPU value."""
    cpu = measure_value(metrics, "model_cpu_hours")
    rows = metrics.where(F.col("model_name").isNotNull()).select("model_name", cpu.alias("cpu"))
    rows = rows.where(F.col("cpu").isNotNull())
    return quantiles(rows, ("model_name",), F.col("cpu"), {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "rows")


def delta_quantiles(flags: DataFrame) -> DataFrame:
    """Per region over paired keys: count and quantiles of the absolute raw-hours change."""
    rows = flags.select("region", F.abs(F.col("delta_raw_hours")).alias("abs_delta"))
    return quantiles(rows, ("region",), F.col("abs_delta"), {"q50": 0.5, "q90": 0.9, "q99": 0.99}, "paired")
