"""Side-by-side comparison of per-group sums on two dates.

Unlike the variance report, the comparison keeps only groups present on both dates, fills no
zeros, flags nothing and reports percent changes directly. Both dates are summed in one
aggregation with conditional sums, and the "present on both" test is a row count per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import RAW, SEC, Measure
from varlake.functions.expr import measure_value
from varlake.operators.pairing import BASELINE, COMPARE, SIDE, tag_sides

COMPARED: tuple[tuple[Measure, str], ...] = ((RAW, "raw_hours"), (SEC, "sec"))
"""Measures of the comparison and their output stems (``baseline_raw_hours``, ``baseline_sec``)."""


def pct_change(delta: Column, base: Column) -> Column:
    """100 x delta / baseline as a double; NULL when the baseline is 0 or either side is NULL."""
    return F.try_divide(F.lit(100.0) * delta.cast("double"), base.cast("double"))


def paired_group_sums(
    metrics: DataFrame,
    baseline_date,
    compare_date,
    region: str | None = None,
    by: tuple[str, ...] = (),
    measures: tuple[tuple[Measure, str], ...] = COMPARED,
) -> DataFrame:
    """Per ``by`` columns and parameter group present on both dates: the sums of each date.

    NULL groups are dropped; sums of only NULLs stay NULL (NaN counts as NULL).
    """
    tagged = tag_sides(metrics.where(F.col("parameter_group").isNotNull()), baseline_date, compare_date, region)
    is_base = F.col(SIDE) == F.lit(BASELINE)
    is_comp = F.col(SIDE) == F.lit(COMPARE)
    aggs = []
    for m, stem in measures:
        value = measure_value(tagged, m.column)
        aggs.append(F.sum(F.when(is_base, value)).cast("double").alias(f"baseline_{stem}"))
        aggs.append(F.sum(F.when(is_comp, value)).cast("double").alias(f"compare_{stem}"))
    aggs.append(F.count(F.when(is_base, F.lit(1))).alias("_base_rows"))
    aggs.append(F.count(F.when(is_comp, F.lit(1))).alias("_comp_rows"))
    sums = tagged.groupBy(*by, "parameter_group").agg(*aggs)
    both = sums.where((F.col("_base_rows") > 0) & (F.col("_comp_rows") > 0))
    return both.drop("_base_rows", "_comp_rows")


def side_by_side(paired: DataFrame, by: tuple[str, ...] = (), measures=COMPARED) -> DataFrame:
    """Baseline, compare, delta and percent change per measure, in comparison column order."""
    cols = []
    for _, stem in measures:
        base, comp = F.col(f"baseline_{stem}"), F.col(f"compare_{stem}")
        delta = comp - base
        cols += [base.alias(f"baseline_{stem}"), comp.alias(f"compare_{stem}"), delta.alias(f"delta_{stem}")]
        cols.append(pct_change(delta, base).alias(f"pct_change_{stem}"))
    return paired.select(*by, "parameter_group", *cols)


def watchlist_groups(parameter_groups: DataFrame, watchlist: str) -> DataFrame:
    """Parameter groups on a named watch list (exact match)."""
    return parameter_groups.where(F.col("watchlist") == F.lit(watchlist)).select("parameter_group").distinct()
