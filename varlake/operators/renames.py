"""Workload keys that vanished between two dates, matched with new ones that look like the same workload renamed."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import any_null
from varlake.operators.pairing import snapshot_pairs

CLOSE = 0.2
"""Largest relative difference of any measure between a key and its new name."""
BANDED = MEASURES[:2]
"""Measures by whose size candidates are sought."""


def _band(value: Column, close: float) -> Column:
    """Number of a value's band of sizes. Values as close as ``close`` lie in the same band or in neighbouring ones;
    negative values and zero have bands far from all others."""
    size = F.floor(F.log(F.abs(value)) / (-math.log(1 - close) * (1 + 1e-6)))
    return F.when(value == 0, F.lit(10**7)).when(value < 0, size - F.lit(10**6)).otherwise(size)


def renamed_keys(metrics: DataFrame, baseline_date, compare_date, close: float = CLOSE) -> DataFrame:
    """Pairs of a key that only the baseline date has and one that only the compare date has, in the same region.

    They share exactly two of their three parts and no measure's sums differ by more than ``close`` of the larger.
    Each is the other's single nearest such key, so none is matched twice; a tie matches nobody. ``distance`` is
    the largest relative difference. Keys with a NULL part are left out.

    A group and model may have very many instances. So keys meet by two parts and by the size of their
    measures, never all of one group with all others.
    """
    pairs = snapshot_pairs(metrics.where(~any_null(KEYS)), baseline_date, compare_date)
    bands = F.array(*[_band(F.col(m.stem), close).cast("long") for m in BANDED])
    side = lambda name, other, names: pairs.where(f"{other}_rows = 0").select("region", *KEYS, *[F.col(n).alias(m.stem) for n, m in zip(names, MEASURES)]).withColumn("bands", bands)
    old = side("baseline", "compare", [m.base for m in MEASURES])
    new = side("compare", "baseline", [m.comp for m in MEASURES])

    # every old key looks into its own bands and those around, and is found by each two of its parts
    around = reduce(lambda found, k: F.flatten(F.transform(found, lambda b: F.transform(F.array(*[F.lit(s) for s in (-1, 0, 1)]), lambda s: F.concat(b, F.array(F.get("bands", F.lit(k)) + s))))),
                    range(len(BANDED)), F.array(F.array().cast("array<bigint>")))
    shared = F.explode(F.array(*[F.struct(F.lit(k).alias("differs"), *[F.col(p).alias(f"p{i}") for i, p in enumerate(p for p in KEYS if p != k)]) for k in KEYS])).alias("parts")
    old_side = old.select("region", F.struct(*KEYS, *[m.stem for m in MEASURES]).alias("old"), F.explode(around).alias("bands"), *KEYS).select("region", "old", "bands", shared)
    new_side = new.select("region", F.struct(*KEYS, *[m.stem for m in MEASURES]).alias("new"), "bands", shared)
    met = old_side.join(new_side, ["region", "bands", "parts"])

    apart = lambda a, b: F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise(F.abs(a - b) / F.greatest(F.abs(a), F.abs(b)))
    distance = F.greatest(*[apart(F.col(f"old.{m.stem}"), F.col(f"new.{m.stem}")) for m in MEASURES])
    near = met.select("region", *[F.col(f"{s}.{k}").alias(f"{s}_{k}") for s in ("old", "new") for k in KEYS], distance.alias("distance")).where(F.col("distance") <= close)
    sides = {s: Window.partitionBy("region", *[f"{s}_{k}" for k in KEYS]) for s in ("old", "new")}
    near = near.select("*", *[F.min("distance").over(w).alias(f"{s}_nearest") for s, w in sides.items()])
    near = near.select("*", *[F.count(F.when(F.col("distance") == F.col(f"{s}_nearest"), 1)).over(w).alias(f"{s}_ties") for s, w in sides.items()])
    single = " AND ".join(f"distance = {s}_nearest AND {s}_ties = 1" for s in sides)
    return near.where(single).drop(*[f"{s}_{c}" for s in sides for c in ("nearest", "ties")])
