"""Learned limits, drivers of a change, renamed keys and capacity windows, against plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest
import support

from varlake.functions.columns import KEYS, MEASURES
from varlake.operators.drivers import change_drivers
from varlake.operators.renames import renamed_keys
from varlake.operators.unusual import unusual_values
from varlake.plans import metrics_jobs, variance_jobs

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
OLD, NEW = dt.date(2025, 10, 1), dt.date(2025, 10, 8)
COLUMNS = "region, eod_date, parameter_group, instance_name, model_name, calc_node_raw_hours, model_cpu_hours, security_count_thousands"


def metric_rows(folder):
    return duckdb.execute(f"SELECT {COLUMNS} FROM read_parquet('{support.data_dir(folder)}/batch_metrics.parquet')").fetchall()


def number(value):
    return None if value is None or math.isnan(value) else value


def sums(rows):
    """(region, date, key) -> the three sums, None without any value."""
    found = defaultdict(lambda: [None] * 3)
    for region, day, *key, a, b, c in rows:
        own = found[region, day, tuple(key)]
        for k, v in enumerate(map(number, (a, b, c))):
            own[k] = own[k] if v is None else (own[k] or 0) + v
    return found


@FOLDERS
def test_unusual_values(spark, folder):
    series = defaultdict(list)
    for (region, day, key), values in sorted(sums(r for r in metric_rows(folder) if None not in r[2:5]).items()):
        for measure, value in zip(("raw_hours", "model_cpu_hours", "security_thousands"), values):
            if value is not None:
                series[region, key, measure].append((day, value))
    standard = {"raw_hours": 10, "model_cpu_hours": 5, "security_thousands": 10}
    expected = []
    for (region, key, measure), days in series.items():
        for k in range(1, len(days)):
            earlier, (day, value) = [v for _, v in days[:k]], days[k]
            usual = statistics.median(earlier)
            allowed = 5 * statistics.median(abs(v - usual) for v in earlier) if k >= 7 else standard[measure]
            if abs(value - usual) > allowed + 1e-9 * abs(value):
                expected.append((region, day, *key, measure, value, usual, float(allowed), k))
    assert expected
    support.assert_rows(metrics_jobs.variance_unusual(spark, support.data_dir(folder)), expected)


def drivers_of(rows):
    """Number of slices, best cut and sizes of its slices, per region."""
    changes = defaultdict(lambda: defaultdict(float))
    for region, day, *key, raw, _, _ in rows:
        if day in (OLD, NEW) and number(raw):
            changes[region][tuple(key)] += raw if day == NEW else -raw
    found = {}
    for region, keys in changes.items():
        total = sum(keys.values())
        if abs(total) <= 1e-9 * sum(map(abs, keys.values())):
            continue
        best = None
        for n in (1, 2, 3):
            for cut in combinations(range(3), n):
                slices = defaultdict(float)
                for key, change in keys.items():
                    slices[tuple(key[k] for k in cut)] += change
                reached, taken = 0.0, []
                for change in sorted((c for c in slices.values() if c * total > 0), key=abs, reverse=True):
                    if abs(reached) >= 0.8 * abs(total) * (1 - 1e-12):
                        break
                    reached += change
                    taken.append(change)
                best = min(best or (math.inf,), (len(taken), -n, ",".join(KEYS[k] for k in cut), taken), key=lambda b: b[:3])
        found[region] = (best[2], [(rank, round(c, 6), round(c / total, 6)) for rank, c in enumerate(best[3], 1)])
    return found


def found_drivers(df):
    found = defaultdict(list)
    for r in df.collect():
        assert all(r[k] is None for k in KEYS if k not in r.cut.split(","))
        found[r.region, r.cut].append((r["rank"], round(r.delta_raw_hours, 6), round(r.share, 6)))
    return {region: (cut, sorted(slices)) for (region, cut), slices in found.items()}


@FOLDERS
def test_drivers(spark, folder):
    expected = drivers_of(metric_rows(folder))
    assert expected and found_drivers(variance_jobs.variance_drivers(spark, support.data_dir(folder))) == expected


def metrics(spark, rows):
    """Rows made up for a test: (date, key parts, value of all three measures)."""
    schema = "region string, eod_date date, parameter_group string, instance_name string, model_name string, calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double"
    return spark.createDataFrame([("emea", day, *key, value, value, value) for day, key, value in rows], schema)


def test_a_planted_cause_is_found(spark):
    rows = [(day, (f"g{g}", f"i{i}", None if g == 3 else "m"), 10.0) for day in (OLD, NEW) for g in range(8) for i in range(20)]
    rows += [(NEW, ("g0", f"i{i}", None), 50.0) for i in range(20)] + [(NEW, ("g5", "i1", "m"), 40.0)]
    found = change_drivers(metrics(spark, rows), OLD, NEW).collect()
    assert [(r.cut, r.parameter_group, r.instance_name, r.model_name, r.delta_raw_hours) for r in found] == [("parameter_group,model_name", "g0", None, None, 1000.0)]
    assert change_drivers(metrics(spark, rows[:320]), OLD, NEW).count() == 0


def renames_of(totals, close=0.2):
    """Matches among (region, date, key) -> sums."""
    days = {day: {(region, key): [v or 0 for v in values] for (region, d, key), values in totals.items() if d == day and None not in key} for day in (OLD, NEW)}
    old, new = ({k: v for k, v in days[a].items() if k not in days[b]} for a, b in ((OLD, NEW), (NEW, OLD)))
    near = defaultdict(list)
    for (region, key), values in old.items():
        for (other, name), theirs in new.items():
            if region == other and sum(a == b for a, b in zip(key, name)) == 2:
                distance = max(0 if a == b == 0 else abs(a - b) / max(abs(a), abs(b)) for a, b in zip(values, theirs))
                if distance <= close:
                    near["old", region, key].append((distance, name))
                    near["new", region, name].append((distance, key))
    single = {k: min(v)[1] for k, v in near.items() if sum(d == min(v)[0] for d, _ in v) == 1}
    return {(region, key, name) for (side, region, key), name in single.items() if side == "old" and single.get(("new", region, name)) == key}


def found_renames(df):
    return {(r.region, tuple(r[f"old_{k}"] for k in KEYS), tuple(r[f"new_{k}"] for k in KEYS)) for r in df.collect()}


@FOLDERS
def test_renamed_keys(spark, folder):
    """Models are renamed for the test, on the later date only."""
    from pyspark.sql import functions as F

    table = spark.read.parquet(f"{support.data_dir(folder)}/batch_metrics.parquet").selectExpr(*COLUMNS.split(", "))
    renamed = table.withColumn("model_name", F.when(F.col("eod_date") == F.lit(NEW), F.regexp_replace("model_name", "_v[24]$", "_v9")).otherwise(F.col("model_name")))
    expected = renames_of(sums(map(tuple, renamed.where(F.col("eod_date").isin(OLD, NEW)).collect())))
    assert expected and found_renames(renamed_keys(renamed, OLD, NEW)) == expected


def test_renames_of_zero_negative_and_tied_keys(spark):
    rows = [(OLD, ("g", "i", "zero"), 0.0), (NEW, ("g", "i", "none"), 0.0), (OLD, ("g", "j", "less"), -5.0), (NEW, ("g", "j", "fewer"), -6.25), (NEW, ("g", "j", "more"), 5.0),
            (OLD, ("g", "k", "tied"), 8.0), (NEW, ("g", "k", "one"), 8.0), (NEW, ("g", "k", "two"), 8.0), (OLD, ("g", "l", "stays"), 1.0), (NEW, ("g", "l", "stays"), 1.0),
            (OLD, ("a", "b", "c"), 3.0), (NEW, ("a", "x", "y"), 3.0)]
    assert found_renames(renamed_keys(metrics(spark, rows), OLD, NEW)) == {
        ("emea", ("g", "i", "zero"), ("g", "i", "none")), ("emea", ("g", "j", "less"), ("g", "j", "fewer"))}


@FOLDERS
def test_capacity_windows(spark, folder):
    rows = [(r[0], r[1], tuple(r[2:5]), number(r[6])) for r in metric_rows(folder)]
    by_day = defaultdict(list)
    for region, day, key, cpu in rows:
        by_day[region, day].append((key, cpu))
    found = metrics_jobs.capacity_windows(spark, support.data_dir(folder)).collect()
    assert {(r.region, r.eod_date, r.days) for r in found} == {(*k, days) for k in by_day for days in (7, 30)}
    for r in found:
        held = [x for back in range(r.days) for x in by_day.get((r.region, r.eod_date - dt.timedelta(back)), ())]
        keys, values = {k for k, _ in held if None not in k}, sorted(v for _, v in held if v is not None)
        assert r.rows == len(held) and abs(r.approx_keys - len(keys)) <= 0.05 * len(keys)
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            rank = lambda p: values[min(max(math.ceil(p * len(values)), 1), len(values)) - 1]
            assert value is None if not values else rank(q - 0.01) <= value <= rank(q + 0.01)


def test_measures_part_after_the_last_shuffle(spark):
    """A key's texts are the larger part of a row, so they are not repeated for every measure before rows are grouped."""
    columns = [*KEYS, *(m.column for m in MEASURES)]
    one = spark.range(3).selectExpr("'nam' AS region", "date_add(DATE '2025-10-01', int(id)) AS eod_date", *[f"{'string' if c in KEYS else 'double'}(id) AS {c}" for c in columns])
    plan = unusual_values(one)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Aggregate")
