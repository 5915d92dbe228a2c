"""Laws of the comparison, checked on generated metric rows."""

from __future__ import annotations

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from varlake.operators import variance
from varlake.operators.pairing import snapshot_pairs

B, C = date(2025, 10, 1), date(2025, 10, 8)
COLUMNS = "region string, eod_date date, parameter_group string, instance_name string, model_name string, calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double"

measure = st.one_of(st.none(), st.integers(-50, 50).map(float))
row = st.tuples(
    st.sampled_from(["nam", "emea"]),
    st.sampled_from([B, C]),
    st.sampled_from(["g1", "g2"]),
    st.sampled_from(["i1", "i2"]),
    st.sampled_from(["m1", "m2"]),
    measure,
    measure,
    measure,
)
rows = st.lists(row, min_size=1, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_swapping_dates_negates_deltas(spark, data):
    df = spark.createDataFrame(data, COLUMNS)
    keys = ["region", "parameter_group", "instance_name", "model_name"]
    fwd = {tuple(r[k] for k in keys): r for r in variance.with_deltas(snapshot_pairs(df, B, C)).collect()}
    back = {tuple(r[k] for k in keys): r for r in variance.with_deltas(snapshot_pairs(df, C, B)).collect()}
    assert fwd.keys() == back.keys()
    for k, r in fwd.items():
        assert r.delta_raw_hours == -back[k].delta_raw_hours


@SETTINGS
@given(rows)
def test_deltas_add_up_to_change_in_totals(spark, data):
    df = spark.createDataFrame(data, COLUMNS)
    deltas = variance.with_deltas(snapshot_pairs(df, B, C, "nam")).collect()
    total = {d: sum((r[5] or 0.0) for r in data if r[0] == "nam" and r[1] == d) for d in (B, C)}
    assert abs(sum(r.delta_raw_hours for r in deltas) - (total[C] - total[B])) < 1e-6


@SETTINGS
@given(rows, st.floats(0.0, 2.0), st.floats(0.0, 2.0))
def test_raising_a_threshold_never_adds_a_flag(spark, data, p1, p2):
    lo, hi = sorted((p1, p2))
    pairs = snapshot_pairs(spark.createDataFrame(data, COLUMNS), B, C)
    keys = ["region", "parameter_group", "instance_name", "model_name"]
    at_lo = {tuple(r[k] for k in keys) for r in variance.flagged_variances(pairs, lo).collect()}
    at_hi = {tuple(r[k] for k in keys) for r in variance.flagged_variances(pairs, hi, {"raw": 20, "cpu": 20, "sec": 20}).collect()}
    assert at_hi <= at_lo


@SETTINGS
@given(rows)
def test_a_date_compared_with_itself_flags_nothing(spark, data):
    pairs = snapshot_pairs(spark.createDataFrame(data, COLUMNS), B, B)
    assert variance.flagged_variances(pairs).count() == 0
