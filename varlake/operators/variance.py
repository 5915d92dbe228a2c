"""Variance between two snapshots: deltas, ratios, flags and the roll-ups of the flagged set.

"Variance" means change between two dates, never statistical variance. Ratios are fractions of the
signed baseline and are NULL when the baseline is 0; they become percentages only in the flagged
table. Flags are strict (``>``) and never NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import (
    ANY_FLAG,
    DEFAULT_PCT_THRESHOLD,
    FLAGGED_COLUMNS,
    MEASURES,
    Measure,
    delta_thresholds,
)
from varlake.functions.expr import above, any_of, exceeds, lit_or_col, rank_score, ratio

RATIO_PREFIX = "ratio_"


def with_deltas(paired: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Adds ``delta_*`` = compare minus baseline per measure."""
    return paired.withColumns({m.delta: F.col(m.comp) - F.col(m.base) for m in measures})


def with_ratios(paired: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Adds ``ratio_*`` = (compare - baseline) / baseline as a fraction, NULL for a zero baseline."""
    return paired.withColumns(
        {RATIO_PREFIX + m.stem: ratio(F.col(m.comp) - F.col(m.base), F.col(m.base)) for m in measures}
    )


def measure_flag(m: Measure, pct_threshold, delta_threshold) -> Column:
    """Flag of one measure: ``|ratio| > pct_threshold`` or ``|delta| > delta_threshold``."""
    return exceeds(F.col(RATIO_PREFIX + m.stem), pct_threshold) | exceeds(F.col(m.delta), delta_threshold)


def with_flags(
    paired: DataFrame,
    pct_threshold=DEFAULT_PCT_THRESHOLD,
    thresholds: dict | None = None,
    measures: tuple[Measure, ...] = MEASURES,
) -> DataFrame:
    """Deltas, ratios, one flag per measure and ``any_metric_flag`` for every paired key.

    Thresholds are literals or columns (for per-request thresholds); missing delta thresholds take
    their defaults.
    """
    given = thresholds or {}
    limits = {}
    for m in measures:
        t = given.get(m.short)
        limits[m.short] = t if isinstance(t, Column) else lit_or_col(delta_thresholds({m.short: t})[m.short])
    out = with_ratios(with_deltas(paired, measures), measures)
    out = out.withColumns({m.flag: measure_flag(m, lit_or_col(pct_threshold), limits[m.short]) for m in measures})
    return out.withColumn(ANY_FLAG, any_of([F.col(m.flag) for m in measures]))


def flagged_table(flags: DataFrame, extra: tuple[str, ...] = (), measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Flagged keys only, in report columns, with ratios turned into percentages (x 100)."""
    pct = {m.pct: F.col(RATIO_PREFIX + m.stem) * F.lit(100.0) for m in measures}
    cols = [pct[c].alias(c) if c in pct else F.col(c) for c in FLAGGED_COLUMNS]
    return flags.where(F.col(ANY_FLAG)).select(*extra, *cols)


def flagged_variances(
    pairs: DataFrame, pct_threshold=DEFAULT_PCT_THRESHOLD, thresholds: dict | None = None
) -> DataFrame:
    """The flagged-variance table of a set of paired keys."""
    return flagged_table(with_flags(pairs, pct_threshold, thresholds))


def weighted_pct(delta: str, base: str) -> Column:
    """100 x sum(delta) / sum(base) as a double, NULL when sum(base) is 0."""
    return F.try_divide(F.sum(delta).cast("double") * F.lit(100.0), F.sum(base).cast("double"))


def group_scores(
    flagged: DataFrame, measures: tuple[Measure, ...] = MEASURES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per parameter group (within each ``by`` group), the weighted percentage change of its
    flagged keys per measure.

    Groups that are NULL are dropped. ``total_weighted_abs`` adds the absolute weighted
    percentages, counting an undefined one as 0.
    """
    per_group = (
        flagged.where(F.col("parameter_group").isNotNull())
        .groupBy(*by, "parameter_group")
        .agg(*[weighted_pct(m.delta, m.base).alias(m.weighted) for m in measures])
    )
    total = reduce(lambda a, b: a + b, [F.coalesce(F.abs(F.col(m.weighted)), F.lit(0.0)) for m in measures])
    return per_group.withColumn("total_weighted_abs", total)


def raw_weighted_pct(flagged: DataFrame) -> DataFrame:
    """Per group, flagged rows' summed raw-hours change and baseline, and their ratio in percent."""
    return (
        flagged.where(F.col("parameter_group").isNotNull())
        .groupBy("parameter_group")
        .agg(
            F.sum("base_raw_hours").cast("double").alias("sum_base"),
            F.sum("delta_raw_hours").cast("double").alias("sum_delta"),
            weighted_pct("delta_raw_hours", "base_raw_hours").alias("weighted_pct"),
        )
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    The sort and limit plan as a single top-k step; the rank is numbered over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups_per(scores: DataFrame, by: tuple[str, ...], k: Column) -> DataFrame:
    """Per ``by`` group, its ``k`` (a column, e.g. each request's own top_k) groups with the
    largest total weighted change, ties by group name, with a 1-based ``rank``.

    The ranking window holds one ``by`` group's parameter groups, a bounded set.
    """
    order = Window.partitionBy(*by).orderBy(rank_score(F.col("total_weighted_abs")).desc(), F.asc("parameter_group"))
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)


def top_groups(scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` groups with the largest total weighted change, ties (to nine decimals) by group
    name ascending."""
    return top_k(scores, [rank_score(F.col("total_weighted_abs")).desc(), F.asc("parameter_group")], k)


def model_cpu(flagged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per model (within each ``by`` group) over flagged rows: |mean CPU percent| (NULLs skipped)
    and |summed CPU-hour change|.

    The absolute value comes after aggregating, so opposite moves cancel. NULL models are dropped.
    """
    return (
        flagged.where(F.col("model_name").isNotNull())
        .groupBy(*by, "model_name")
        .agg(
            F.abs(F.avg("pct_model_cpu_hours")).alias("pct_model_cpu_hours"),
            F.abs(F.sum("delta_model_cpu_hours")).cast("double").alias("delta_model_cpu_hours"),
        )
    )


def top_models_per(models: DataFrame, by: tuple[str, ...], k: Column) -> DataFrame:
    """Per ``by`` group, its ``k`` models with the largest absolute mean CPU percent (undefined
    last, ties by name), with a 1-based ``rank``."""
    order = Window.partitionBy(*by).orderBy(rank_score(F.col("pct_model_cpu_hours")).desc_nulls_last(), F.asc("model_name"))
    return models.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def top_models(models: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` models with the largest absolute mean CPU percent, undefined last, ties by name."""
    return top_k(models, [rank_score(F.col("pct_model_cpu_hours")).desc_nulls_last(), F.asc("model_name")], k)


def signed_series(top: DataFrame, pct_threshold=DEFAULT_PCT_THRESHOLD, measures: tuple[Measure, ...] = MEASURES):
    """Chart series of the top groups: one row per group and measure with its signed weighted
    change, its direction (``up`` for >= 0, ``down`` below, NULL when undefined) and the
    threshold band in percent."""
    band = float(pct_threshold) * 100.0
    rows = F.inline(
        F.array(*[F.struct(F.lit(m.label).alias("measure"), F.col(m.weighted).alias("weighted_pct")) for m in measures])
    )
    long = top.select("parameter_group", rows)
    direction = F.when(F.col("weighted_pct") >= 0, F.lit("up")).when(F.col("weighted_pct") < 0, F.lit("down"))
    return long.select(
        "parameter_group",
        "measure",
        "weighted_pct",
        direction.alias("direction"),
        F.lit(-band).alias("lower_threshold"),
        F.lit(band).alias("upper_threshold"),
    )


def stacked_series(top: DataFrame, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Stacked-bar series of the top groups: each measure's absolute weighted change (undefined as
    0) and the sum of the measures stacked below it, in the order raw, cpu, sec."""
    parts = []
    offset = F.lit(0.0)
    for m in measures:
        size = F.coalesce(F.abs(F.col(m.weighted)), F.lit(0.0))
        parts.append(
            F.struct(F.lit(m.label).alias("measure"), size.alias("abs_weighted_pct"), offset.alias("stack_offset"))
        )
        offset = offset + size
    return top.select("parameter_group", F.inline(F.array(*parts)))


def flag_counts(flags: DataFrame, by: tuple[str, ...], measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Per ``by`` group: paired keys, flagged keys and keys flagged per measure."""
    return flags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("keys_paired"),
        F.count(F.when(F.col(ANY_FLAG), 1)).alias("keys_flagged"),
        *[F.count(F.when(F.col(m.flag), 1)).alias(f"{m.short}_flags") for m in measures],
    )


def flag_streaks(flagged: DataFrame, key: tuple[str, ...], position: str, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """Maximal runs of consecutive positions at which each ``key`` was flagged.

    ``flagged`` holds at most one flagged row per key and position (a comparison's place in its
    region's date sequence). Position minus the row's number within its key is constant along a run
    of consecutive positions, so it names the run. The window and the aggregation share one
    shuffle on the key, and a key holds at most one row per comparison, so no window is large.
    """
    order = Window.partitionBy(*key).orderBy(position)
    runs = flagged.withColumn("_run", F.col(position) - F.row_number().over(order))
    return runs.groupBy(*key, "_run").agg(
        F.min("baseline_date").alias("first_baseline_date"),
        F.max("compare_date").alias("last_compare_date"),
        F.count(F.lit(1)).alias("comparisons"),
        *[F.count(F.when(F.col(m.flag), 1)).alias(f"{m.short}_flags") for m in measures],
    ).drop("_run")


def threshold_sweep(flags: DataFrame, pct_thresholds, measures: tuple[Measure, ...] = MEASURES) -> DataFrame:
    """How many paired keys each ratio threshold would flag, in one pass over the pairs.

    A key is flagged at threshold ``p`` when any measure's delta exceeds its threshold or its
    largest absolute ratio exceeds ``p``; one conditional count per threshold avoids pairing every
    key with every threshold.
    """
    by_delta = any_of([F.col(f"_delta_{m.short}") for m in measures])
    largest = F.greatest(*[F.abs(F.col(RATIO_PREFIX + m.stem)) for m in measures])
    counts = []
    for i, p in enumerate(pct_thresholds):
        over = F.coalesce(above(largest, float(p)), F.lit(False))
        counts.append(F.count(F.when(by_delta | over, 1)).alias(f"f{i}"))
        counts.append(F.count(F.when(~by_delta & over, 1)).alias(f"r{i}"))
    summary = flags.agg(F.count(F.lit(1)).alias("keys_paired"), *counts)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(float(p)).alias("pct_threshold"),
                    F.col("keys_paired"),
                    F.col(f"f{i}").alias("keys_flagged"),
                    F.col(f"r{i}").alias("flagged_by_ratio_only"),
                )
                for i, p in enumerate(pct_thresholds)
            ]
        )
    )
    return summary.select(rows)


def with_delta_flags(flags: DataFrame, thresholds: dict | None = None, measures: tuple[Measure, ...] = MEASURES):
    """Adds ``_delta_<short>``: whether the measure's |delta| alone exceeds its threshold."""
    limits = delta_thresholds(thresholds)
    return flags.withColumns({f"_delta_{m.short}": exceeds(F.col(m.delta), limits[m.short]) for m in measures})
