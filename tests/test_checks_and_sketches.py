"""Row checks, request checks and the accuracy of the approximate statistics."""

from __future__ import annotations

import math
from datetime import date, datetime

import support

from varlake.operators import quality
from varlake.plans import metrics_jobs, variance_jobs


def test_quarantine_and_clean_rows(spark):
    cols = "region string, eod_date date, parameter_group string, instance_name string, model_name string, calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double, source_file string, loaded_at timestamp_ntz"
    d, t = date(2025, 10, 1), datetime(2025, 10, 1, 20)
    rows = [
        ("nam", d, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, None, "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, "g2", "i1", "m1", float("nan"), None, 1.0, "f", t),
        ("nam", d, "g3", "i1", "m1", None, None, None, "f", t),
    ]
    check = quality.check_metrics(spark.createDataFrame(rows, cols))
    counts = {r.reason: r.rows for r in check.counts.collect()}
    assert counts == {"exact_repeat": 2, "null_key": 1, "nan_measure": 1}
    assert sorted(r.parameter_group for r in check.clean.collect()) == ["g1", "g3"]
    assert sum(r.copies for r in check.quarantine.collect()) == 4


def test_counts_from_the_quarantine_equal_the_counts(spark):
    cols = "region string, eod_date date, parameter_group string, instance_name string, model_name string, calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double, source_file string, loaded_at timestamp_ntz"
    d, e, t = date(2025, 10, 1), date(2025, 10, 2), datetime(2025, 10, 1, 20)
    rows = [
        ("nam", d, None, "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, None, "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("nam", d, "g2", "i1", None, float("nan"), None, 1.0, "f", t),
        ("nam", d, "g2", "i1", None, float("nan"), None, 1.0, "f", t),
        ("nam", d, "g2", "i1", None, float("nan"), None, 1.0, "f", t),
        ("emea", e, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("emea", e, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
        ("emea", e, "g1", "i2", "m1", float("nan"), 1.0, 1.0, "f", t),
        (None, None, "g1", "i1", "m1", 1.0, 1.0, 1.0, "f", t),
    ]
    check = quality.check_metrics(spark.createDataFrame(rows, cols))
    want = support.multiset(map(tuple, check.counts.collect()))
    assert support.multiset(map(tuple, quality.quarantine_counts(check.quarantine).collect())) == want
    assert want[("nam", d, "exact_repeat", 3)] == 1 and want[("nam", d, "null_key", 5)] == 1


def test_request_findings(spark):
    metrics = variance_jobs.metrics_table(spark, support.data_dir("sf0.001"))
    cols = "request_id bigint, region string, baseline_date date, compare_date date, pct_threshold double, raw_delta_threshold double, cpu_delta_threshold double, sec_delta_threshold double, top_k int"
    # made up for the test: requests with one problem each, and one without
    requests = spark.createDataFrame(
        [
            (1, "nam", date(2025, 10, 1), date(2025, 10, 8), 0.2, None, 5.0, 10.0, 5),
            (2, "nam", date(2025, 10, 8), date(2025, 10, 8), 0.2, 10.0, 5.0, 10.0, 5),
            (3, "nowhere", date(2025, 10, 1), date(2025, 10, 8), 0.2, 10.0, 5.0, 10.0, 5),
            (4, "", date(2030, 1, 1), date(2025, 10, 8), float("nan"), -1.0, 5.0, 10.0, 0),
        ],
        cols,
    )
    found = sorted((r.request_id, r.finding) for r in quality.request_findings(requests, metrics).collect())
    assert found == [
        (2, "same_date"),
        (3, "no_baseline_data"),
        (3, "no_compare_data"),
        (3, "unknown_region"),
        (4, "bad_threshold"),
        (4, "bad_top_k"),
        (4, "compare_before_baseline"),
        (4, "no_baseline_data"),
    ]
    runnable = quality.runnable_requests(requests, quality.request_findings(requests, metrics))
    assert [r.request_id for r in runnable.collect()] == [1]


def nearest_rank_band(values, q, slack=0.01):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, math.ceil((q - slack) * n) - 1)]
    hi = s[min(n - 1, max(0, math.ceil((q + slack) * n) - 1))]
    return lo, hi


def test_model_quantiles_within_rank_error(spark):
    data = support.data_dir("sf0.01")
    got = {r.model_name: r for r in metrics_jobs.approx_model_cpu_quantiles(spark, data).collect()}
    rows = variance_jobs.metrics_table(spark, data).select("model_name", "model_cpu_hours").collect()
    by_model = {}
    for m, v in rows:
        if m is not None and v is not None and not math.isnan(v):
            by_model.setdefault(m, []).append(v)
    assert set(got) == set(by_model)
    for m, values in by_model.items():
        assert got[m].rows == len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            lo, hi = nearest_rank_band(values, q)
            assert lo <= got[m][name] <= hi


def test_distinct_keys_within_five_percent(spark):
    data = support.data_dir("sf0.01")
    con = support.duckdb_views(data)
    exact = dict(
        ((r, d), n)
        for r, d, n in con.execute(
            "SELECT region, eod_date, COUNT(DISTINCT (parameter_group, instance_name, model_name)) FILTER ("
            "WHERE parameter_group IS NOT NULL AND instance_name IS NOT NULL AND model_name IS NOT NULL) "
            "FROM batch_metrics GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.region, r.eod_date): r.approx_keys for r in metrics_jobs.approx_distinct_keys(spark, data).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_delta_quantiles_within_rank_error(spark):
    data = support.data_dir("sf0.01")
    from varlake.plans.params import ALL_REGIONS

    flags = variance_jobs.comparison_flags(variance_jobs.metrics_table(spark, data), ALL_REGIONS)
    deltas = {}
    for r in flags.select("region", "delta_raw_hours").collect():
        deltas.setdefault(r.region, []).append(abs(r.delta_raw_hours))
    for r in metrics_jobs.approx_delta_quantiles(spark, data).collect():
        assert r.paired == len(deltas[r.region])
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            lo, hi = nearest_rank_band(deltas[r.region], q)
            assert lo <= r[name] <= hi
