"""Day-over-day histories: daily totals per group or model with the change from the previous
stored date.

Totals are aggregated first (partial aggregation absorbs hot groups), so the window that finds the
previous date sorts one row per stored date of each group, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import MEASURES
from varlake.functions.expr import measure_value


def with_previous(daily: DataFrame, by: tuple[str, ...], value: str, delta: str) -> DataFrame:
    """Adds ``prev_date`` (latest earlier date of the same ``by`` group) and ``delta`` = value minus
    its value on that date (NULL if either is NULL or there is no earlier date)."""
    order = Window.partitionBy(*by).orderBy("eod_date")
    return daily.withColumns(
        {"prev_date": F.lag("eod_date").over(order), delta: F.col(value) - F.lag(value).over(order)}
    )


def group_history(metrics: DataFrame) -> DataFrame:
    """Per region, parameter group (NULL dropped) and date: measure sums and the raw-hours change
    from the group's previous stored date."""
    daily = (
        metrics.where(F.col("parameter_group").isNotNull())
        .groupBy("region", "parameter_group", "eod_date")
        .agg(*[F.sum(measure_value(metrics, m.column)).cast("double").alias(m.stem) for m in MEASURES])
    )
    out = with_previous(daily, ("region", "parameter_group"), "raw_hours", "delta_raw_hours")
    return out.select(
        "region", "parameter_group", "eod_date", *(m.stem for m in MEASURES), "prev_date", "delta_raw_hours"
    )


def model_cpu_history(metrics: DataFrame) -> DataFrame:
    """Per model (NULL dropped) and date over all regions: CPU hours, distinct instances and the
    change from the model's previous stored date."""
    daily = (
        metrics.where(F.col("model_name").isNotNull())
        .groupBy("model_name", "eod_date")
        .agg(
            F.sum(measure_value(metrics, "model_cpu_hours")).cast("double").alias("cpu_hours"),
            F.countDistinct("instance_name").alias("instances"),
        )
    )
    out = with_previous(daily, ("model_name",), "cpu_hours", "delta_cpu_hours")
    return out.select("model_name", "eod_date", "cpu_hours", "instances", "prev_date", "delta_cpu_hours")
