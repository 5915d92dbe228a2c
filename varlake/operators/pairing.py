"""Snapshot sums and the pairing of two snapshots.

A comparison pairs each workload key's baseline-date sums with its compare-date sums. Rather than
aggregating each date and full-outer-joining the two aggregates (two aggregations and a join, three
shuffles), rows of both dates are tagged with their side and summed once with conditional sums:
one shuffle on the key, with map-side partial aggregation that absorbs repeated and hot keys.

A key with a NULL part never pairs with anything, as with an equi-join: such rows are grouped per
side, so they give one row for the baseline and one for the compare date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varlake.functions.columns import KEYS, MEASURES, Measure
from varlake.functions.expr import any_null, measure_value

BASELINE = "baseline"
COMPARE = "compare"
SIDE = "side"


def as_date(value) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))


def filter_snapshot(df: DataFrame, eod_date, region: str | None = None) -> DataFrame:
    """Rows of one snapshot date and, when ``region`` is given, one region (exact, case-sensitive).

    ``None`` or ``""`` keeps every region. Both predicates reach the Parquet scan as partition or
    pushed filters.
    """
    out = df.where(F.col("eod_date") == F.lit(as_date(eod_date)))
    if region:
        out = out.where(F.col("region") == F.lit(region))
    return out


def tag_sides(df: DataFrame, baseline_date, compare_date, region: str | None = None) -> DataFrame:
    """Rows of the two snapshot dates (and one region, if given) with a ``side`` column.

    When both dates are the same day every row belongs to both sides and appears twice.
    """
    b, c = as_date(baseline_date), as_date(compare_date)
    rows = df.where(F.col("eod_date").isin(b, c))
    if region:
        rows = rows.where(F.col("region") == F.lit(region))
    if b == c:
        side = F.explode(F.array(F.lit(BASELINE), F.lit(COMPARE)))
    else:
        side = F.when(F.col("eod_date") == F.lit(b), F.lit(BASELINE)).otherwise(F.lit(COMPARE))
    return rows.withColumn(SIDE, side)


def pair_snapshots(
    tagged: DataFrame,
    by: tuple[str, ...] = (),
    keys: tuple[str, ...] = KEYS,
    measures: tuple[Measure, ...] = MEASURES,
    keep_unpaired_side: bool = False,
) -> DataFrame:
    """Pair baseline and compare sums per ``by`` columns, region and key.

    ``tagged`` holds metric rows with a ``side`` column (see :func:`tag_sides`). Returns one row per
    paired key with ``base_*`` and ``comp_*`` sums (NaN counted as NULL; a missing side or an
    all-NULL sum is 0) and ``baseline_rows`` / ``compare_rows``, the number of ``tagged`` rows behind
    each side (0 when the key is absent on that date). With ``keep_unpaired_side`` the output keeps
    ``_unpaired_side``, the side of a key with a NULL part (NULL for complete keys), which with the
    key identifies a row.
    """
    is_base = F.col(SIDE) == F.lit(BASELINE)
    is_comp = F.col(SIDE) == F.lit(COMPARE)
    aggs: list[Column] = []
    for m in measures:
        value = measure_value(tagged, m.column)
        aggs.append(F.sum(F.when(is_base, value)).alias(m.base))
        aggs.append(F.sum(F.when(is_comp, value)).alias(m.comp))
    aggs.append(F.count(F.when(is_base, F.lit(1))).alias("baseline_rows"))
    aggs.append(F.count(F.when(is_comp, F.lit(1))).alias("compare_rows"))
    unpaired_side = F.when(any_null(keys), F.col(SIDE)).alias("_unpaired_side")
    grouped = tagged.groupBy(*by, "region", *keys, unpaired_side).agg(*aggs)
    zero = F.lit(0.0)
    filled = [
        F.coalesce(F.col(name).cast("double"), zero).alias(name) for m in measures for name in (m.base, m.comp)
    ]
    extra = ["_unpaired_side"] if keep_unpaired_side else []
    return grouped.select(*by, "region", *keys, *extra, *filled, "baseline_rows", "compare_rows")


def key_sums(metrics: DataFrame) -> DataFrame:
    """``metrics`` with the rows of one region, date and key added up, under the same column names.

    Pairs made of these equal those made of the rows. Where a date takes part in several comparisons,
    only the sums are repeated.
    """
    sums = [F.sum(measure_value(metrics, m.column)).alias(m.column) for m in MEASURES]
    return metrics.groupBy("region", "eod_date", *KEYS).agg(*sums)


def snapshot_pairs(
    metrics: DataFrame,
    baseline_date,
    compare_date,
    region: str | None = None,
) -> DataFrame:
    """Paired sums of one comparison: region (``None`` or ``""`` for all), baseline and compare date."""
    return pair_snapshots(tag_sides(metrics, baseline_date, compare_date, region))


def snapshot_sums(
    metrics: DataFrame,
    keys: tuple[str, ...] = KEYS,
    measures: tuple[Measure, ...] = MEASURES,
    count_rows: bool = False,
) -> DataFrame:
    """Per region, date and key, the sum of each measure (NaN as NULL; all-NULL sums stay NULL).

    NULL key parts group as their own value. With ``count_rows`` a ``rows`` column counts inputs.
    """
    aggs = [F.sum(measure_value(metrics, m.column)).cast("double").alias(m.stem) for m in measures]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return metrics.groupBy("region", "eod_date", *keys).agg(*aggs)
