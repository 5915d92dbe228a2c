"""Hand-worked variance edge cases: repeated keys, thresholds hit exactly, new and vanished keys,
negative and NULL measures, NULL keys, another region and another date."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from varlake.operators import compare, variance
from varlake.operators.pairing import snapshot_pairs

B, C, X = date(2025, 10, 1), date(2025, 10, 8), date(2025, 10, 5)
COLUMNS = "region string, eod_date date, parameter_group string, instance_name string, model_name string, calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double"
ROWS = [
    ("nam", B, "g1", "i1", "m1", 10.0, 4.0, 10.0),
    ("nam", B, "g1", "i1", "m1", 10.0, 4.0, 10.0),
    ("nam", C, "g1", "i1", "m1", 25.0, 12.0, 20.0),
    ("nam", B, "g1", "i2", "m1", 50.0, 25.0, 50.0),
    ("nam", C, "g1", "i2", "m1", 60.0, 30.0, 60.0),
    ("nam", C, "g1", "i3", "m6", 15.0, 0.0, 0.0),
    ("nam", B, "g2", "i1", "m2", 1000.0, 100.0, 100.0),
    ("nam", C, "g2", "i1", "m2", 1011.0, 100.0, 100.0),
    ("nam", B, "g3", "i1", "m1", 4.0, 2.0, 1.0),
    ("nam", C, "g3", "i2", "m3", 3.0, 1.0, 1.0),
    ("nam", C, "g4", "i1", "m3", 20.0, 6.0, 0.0),
    ("nam", B, "g5", "i1", "m5", -10.0, None, 10.0),
    ("nam", C, "g5", "i1", "m5", -5.0, None, 10.0),
    ("nam", B, "g6", "i1", "m2", 10.0, 10.0, 10.0),
    ("nam", C, "g6", "i1", "m2", 10.0, 15.0, 10.0),
    ("nam", B, None, "i1", "m4", 8.0, 2.0, 0.0),
    ("nam", C, None, "i1", "m4", 8.0, 2.0, 0.0),
    ("emea", B, "g1", "i1", "m1", 7.0, 7.0, 7.0),
    ("emea", C, "g1", "i1", "m1", 7.0, 7.0, 7.0),
    ("nam", X, "g1", "i1", "m1", 999.0, 999.0, 999.0),
]


@pytest.fixture(scope="module")
def metrics(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def flagged(metrics, region="nam"):
    return variance.flagged_variances(snapshot_pairs(metrics, B, C, region))


def test_pairing_counts(metrics):
    assert snapshot_pairs(metrics, B, C, "nam").count() == 11
    assert snapshot_pairs(metrics, B, C, None).count() == 12
    assert flagged(metrics, None).count() == 8


def test_flagged_rows(metrics):
    expected = {
        ("g1", "i1", "m1"): (25, 50, 0, True, True, False),
        ("g1", "i3", "m6"): (None, None, None, True, False, False),
        ("g2", "i1", "m2"): (1.1, 0, 0, True, False, False),
        ("g3", "i1", "m1"): (-100, -100, -100, True, True, True),
        ("g4", "i1", "m3"): (None, None, None, True, True, False),
        ("g5", "i1", "m5"): (-50, None, 0, True, False, False),
        ("g6", "i1", "m2"): (0, 50, 0, False, True, False),
        (None, "i1", "m4"): (-100, -100, None, True, True, False),
    }
    rows = flagged(metrics).collect()
    assert len(rows) == len(expected)
    for r in rows:
        pct_raw, pct_cpu, pct_sec, f_raw, f_cpu, f_sec = expected[(r.parameter_group, r.instance_name, r.model_name)]
        assert same(r.pct_raw_hours, pct_raw) and same(r.pct_model_cpu_hours, pct_cpu)
        assert same(r.pct_security_thousands, pct_sec)
        assert (r.raw_var_flag, r.cpu_var_flag, r.sec_var_flag, r.any_metric_flag) == (f_raw, f_cpu, f_sec, True)


def test_top_groups_in_order(metrics):
    top = variance.top_groups(variance.group_scores(flagged(metrics))).orderBy("rank").collect()
    expected = [
        ("g3", -100, -100, -100, 300),
        ("g1", 100, 50, 0, 150),
        ("g5", -50, None, 0, 50),
        ("g6", 0, 50, 0, 50),
        ("g2", 1.1, 0, 0, 1.1),
    ]
    assert [r.parameter_group for r in top] == [e[0] for e in expected]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    for r, e in zip(top, expected):
        assert same(r.weighted_pct_raw, e[1]) and same(r.weighted_pct_cpu, e[2])
        assert same(r.weighted_pct_sec, e[3]) and same(r.total_weighted_abs, e[4])


def test_top_models_in_order(metrics):
    top = variance.top_models(variance.model_cpu(flagged(metrics))).orderBy("rank").collect()
    expected = [("m4", 100, 2), ("m1", 25, 2), ("m2", 25, 5), ("m3", None, 6), ("m5", None, 0)]
    assert [r.model_name for r in top] == [e[0] for e in expected]
    for r, e in zip(top, expected):
        assert same(r.pct_model_cpu_hours, e[1]) and same(r.delta_model_cpu_hours, e[2])


def test_chart_series(metrics):
    top = variance.top_groups(variance.group_scores(flagged(metrics)))
    signed = {(r.parameter_group, r.measure): r for r in variance.signed_series(top, 0.2).collect()}
    assert signed[("g5", "CPU")].direction is None and signed[("g5", "CPU")].weighted_pct is None
    assert signed[("g3", "RAW")].direction == "down" and signed[("g6", "RAW")].direction == "up"
    assert {(r.lower_threshold, r.upper_threshold) for r in signed.values()} == {(-20.0, 20.0)}
    stacked = {(r.parameter_group, r.measure): r for r in variance.stacked_series(top).collect()}
    assert same(stacked[("g1", "SEC")].stack_offset, 150) and same(stacked[("g5", "SEC")].stack_offset, 50)
    assert same(stacked[("g5", "CPU")].abs_weighted_pct, 0)


def test_other_region_gives_empty_rollups(metrics):
    f = flagged(metrics, "emea")
    assert snapshot_pairs(metrics, B, C, "emea").count() == 1
    assert f.count() == 0
    assert variance.top_groups(variance.group_scores(f)).count() == 0
    assert variance.top_models(variance.model_cpu(f)).count() == 0
    assert len(variance.top_groups(variance.group_scores(f)).columns) == 6


def test_region_match_is_exact(metrics, spark):
    upper = spark.createDataFrame([("NAM", B, "g1", "i1", "m1", 1.0, 1.0, 1.0)], COLUMNS)
    assert snapshot_pairs(metrics.unionByName(upper), B, C, "nam").count() == 11


def test_two_date_comparison(metrics):
    paired = compare.paired_group_sums(
        metrics.where("parameter_group in ('g1', 'g3', 'g4')"), B, C, "nam"
    )
    rows = {r.parameter_group: r for r in compare.side_by_side(paired).collect()}
    assert set(rows) == {"g1", "g3"}
    g1, g3 = rows["g1"], rows["g3"]
    assert (g1.baseline_raw_hours, g1.compare_raw_hours, g1.delta_raw_hours) == (70, 100, 30)
    assert same(g1.pct_change_raw_hours, 42.857142857142854) and same(g1.pct_change_sec, 14.285714285714286)
    assert (g3.baseline_raw_hours, g3.compare_raw_hours) == (4, 3) and same(g3.pct_change_raw_hours, -25)
    assert same(g3.pct_change_sec, 0)


def test_same_date_compares_nothing_away(metrics):
    pairs = snapshot_pairs(metrics, B, B, "nam")
    rows = pairs.collect()
    complete = [r for r in rows if r.parameter_group is not None]
    assert all(r.base_raw_hours == r.comp_raw_hours for r in complete)
    assert variance.flagged_variances(pairs.where("parameter_group is not null")).count() == 0
    # a NULL-part key never pairs, even with itself: one row per side
    assert len([r for r in rows if r.parameter_group is None]) == 2


def test_scores_equal_but_for_rounding_noise_rank_by_name(spark):
    # three totals that are 300 in exact arithmetic, as float sums in different orders give them
    scores = spark.createDataFrame(
        [("c", 300.0), ("a", 299.99999999999994), ("b", 300.00000000000006), ("d", 299.5)],
        "parameter_group string, total_weighted_abs double",
    )
    assert [r.parameter_group for r in variance.top_groups(scores, 3).collect()] == ["a", "b", "c"]
    per = variance.top_groups_per(scores.withColumn("request_id", F.lit(1)), ("request_id",), F.lit(4))
    assert [r.parameter_group for r in per.orderBy("rank").collect()] == ["a", "b", "c", "d"]
    models = spark.createDataFrame(
        [("m2", 100.0), ("m1", 99.99999999999999), ("m3", None)], "model_name string, pct_model_cpu_hours double"
    )
    assert [r.model_name for r in variance.top_models(models, 3).collect()] == ["m1", "m2", "m3"]
