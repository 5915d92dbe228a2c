"""What explains a region's change between two dates: the fewest slices that account for most of it."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import KEYS, RAW
from varlake.functions.expr import measure_value

ENOUGH = 0.8
"""Share of the change that slices must reach."""
STEPS_PER_OCTAVE = 4
"""Slices are ranked within classes of size; so many classes lie between a size and its double."""
CUTS = [cut for n in range(1, len(KEYS) + 1) for cut in combinations(KEYS, n)]
"""Every set of key columns by which the metrics can be sliced."""


def change_drivers(metrics: DataFrame, baseline_date, compare_date, enough: float = ENOUGH) -> DataFrame:
    """Per region, the slices that explain ``enough`` of its change in raw hours, largest first.

    A cut is a set of key columns, its slices their combinations of values (NULL is one). For each cut,
    slices that changed in the region's direction are taken by size until they suffice. The cut that needs the
    fewest wins; of equals that with more columns, then the first by name. Returns ``region``, ``cut``, the key
    columns (NULL outside the cut), ``rank``, ``delta_raw_hours`` and its ``share`` of the region's change.
    Regions that didn't change have no rows.

    Rows are summed per key first, so all cuts are made from one small table. Slices are summed per class of
    size before they are ranked; only the classes that are needed get ranked, each by itself.
    """
    value = F.coalesce(measure_value(metrics, RAW.column), F.lit(0.0))
    signed = F.when(F.col("eod_date") == F.lit(compare_date), value).otherwise(F.lit(0.0)) - F.when(F.col("eod_date") == F.lit(baseline_date), value).otherwise(F.lit(0.0))
    keys = metrics.where(F.col("eod_date").isin(baseline_date, compare_date)).groupBy("region", *KEYS).agg(F.sum(signed).alias("change"))
    totals = keys.groupBy("region").agg(F.sum("change").alias("total"), F.sum(F.abs("change")).alias("moved"))
    totals = totals.where(F.abs("total") > F.col("moved") * 1e-12).drop("moved")  # what is left of a sum of zero is rounding

    parts = [F.struct(F.lit(",".join(cut)).alias("cut"), F.lit(len(cut)).alias("columns"), *[(F.col(k) if k in cut else F.lit(None).cast("string")).alias(k) for k in KEYS]) for cut in CUTS]
    slices = keys.select("region", "change", F.inline(F.array(*parts))).groupBy("region", "cut", "columns", *KEYS).agg(F.sum("change").alias("change"))
    slices = slices.join(totals, "region").where(F.col("change") * F.signum("total") > 0)
    sized = slices.withColumn("size_class", F.floor(F.log2(F.abs("change")) * STEPS_PER_OCTAVE))

    cut = ["region", "cut"]
    larger = Window.partitionBy(*cut).orderBy(F.desc("size_class")).rowsBetween(Window.unboundedPreceding, -1)
    classes = sized.groupBy(*cut, "size_class").agg(F.sum("change").alias("sum"), F.count("*").alias("slices"))
    before = classes.select(*cut, "size_class", F.coalesce(F.sum("sum").over(larger), F.lit(0.0)).alias("sum_before"), F.coalesce(F.sum("slices").over(larger), F.lit(0)).alias("slices_before"))
    short = lambda reached: F.abs(reached) < F.abs("total") * enough * (1 - 1e-12)
    own = Window.partitionBy(*cut, "size_class").orderBy(F.desc(F.abs("change")), *KEYS)
    ranked = sized.join(before, [*cut, "size_class"]).where(short(F.col("sum_before"))).select(
        "*", (F.row_number().over(own) + F.col("slices_before")).cast("int").alias("rank"),
        (F.coalesce(F.sum("change").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) + F.col("sum_before")).alias("reached"))
    taken = ranked.where(short(F.col("reached")))

    best = taken.groupBy(*cut, "columns").agg(F.count("*").alias("n")).groupBy("region").agg(F.min(F.struct("n", -F.col("columns"), "cut")).getField("cut").alias("cut"))
    return taken.join(best, cut).select("region", "cut", *KEYS, "rank", F.col("change").alias("delta_raw_hours"), (F.col("change") / F.col("total")).alias("share"))
