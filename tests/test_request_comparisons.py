"""Per-request comparisons and result ordering, against plain sums over the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest
import support

from varlake.plans import metrics_jobs, sql_jobs, variance_jobs

MEASURES = ("calc_node_raw_hours", "model_cpu_hours", "security_count_thousands")
KEY = ("region", "parameter_group", "instance_name", "model_name")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return support.data_dir(request.param)


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def number(value):
    return None if value is None or math.isnan(value) else value


def flagged(request, metrics):
    """Keys that a request flags, worked out one key at a time."""
    limits = [request[f"{m}_delta_threshold"] for m in ("raw", "cpu", "sec")]
    limits = [d if t is None else t for t, d in zip(limits, (10, 5, 10))]
    sums = defaultdict(lambda: [[0.0] * 3, [0.0] * 3])
    for r in metrics:
        for side, day in enumerate((request.baseline_date, request.compare_date)):
            if r.eod_date == day and (not request.region or r.region == request.region):
                key = tuple(r[k] for k in KEY)
                alone = side if None in key else None  # keys with a NULL part never pair
                for k, m in enumerate(MEASURES):
                    sums[key, alone][side][k] += number(r[m]) or 0.0
    out, close = set(), set()
    for (key, _), (base, comp) in sums.items():
        for b, c, limit in zip(base, comp, limits):
            tests = [(abs(c - b), limit)] + ([(abs((c - b) / b), request.pct_threshold)] if b else [])
            out |= {key for value, most in tests if value > most}
            close |= {key for value, most in tests if math.isclose(value, most, rel_tol=1e-9)}
    return out, close


def test_restatement_matches_plain_version(spark, folder):
    metrics = rows(spark, folder, "batch_metrics")
    found = defaultdict(dict)
    for r in variance_jobs.request_restatement(spark, folder).collect():
        found[r.request_id][tuple(r[k] for k in KEY)] = r.change
    for request in rows(spark, folder, "run_requests"):
        days = {request.baseline_date, request.compare_date}
        own = [r for r in metrics if r.eod_date in days]
        now, close_now = flagged(request, own)
        then, close_then = flagged(request, [r for r in own if r.loaded_at <= request.requested_at])
        expected = {**dict.fromkeys(now - then, "added"), **dict.fromkeys(then - now, "dropped")}
        skip = close_now | close_then
        got = found[request.request_id]
        assert {k: v for k, v in got.items() if k not in skip} == {k: v for k, v in expected.items() if k not in skip}


def group_sums(metrics, day, region, group):
    own = [r for r in metrics if (r.eod_date, r.region, r.parameter_group) == (day, region, group)]
    values = [[v for r in own if (v := number(r[m])) is not None] for m in ("calc_node_raw_hours", "security_count_thousands")]
    return [math.fsum(v) if v else None for v in values] if own else None


def test_group_comparison_of_every_request(spark, folder):
    metrics = rows(spark, folder, "batch_metrics")
    lists = {r.parameter_group: r.watchlist for r in rows(spark, folder, "parameter_groups") if r.watchlist is not None}
    by_place = defaultdict(list)
    for r in metrics:
        if r.parameter_group in lists:
            by_place[r.eod_date, r.region, r.parameter_group].append(r)
    expected = {}
    for q in rows(spark, folder, "run_requests"):
        for day, region, group in by_place:
            if day == q.baseline_date and (q.compare_date, region, group) in by_place and (not q.region or q.region == region):
                base, comp = (group_sums(by_place[d, region, group], d, region, group) for d in (day, q.compare_date))
                expected[q.request_id, region, group] = (lists[group], base[0], comp[0], base[1], comp[1])
    found = variance_jobs.two_date_compare_requests(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        watchlist, *sums = expected[r.request_id, r.region, r.parameter_group]
        assert r.watchlist == watchlist
        for got, due in zip([r.baseline_raw_hours, r.compare_raw_hours, r.baseline_sec, r.compare_sec], sums):
            assert got == due or got == pytest.approx(due, rel=1e-9, abs=1e-9)


def test_comparison_takes_the_callers_groups(spark, folder):
    metrics = variance_jobs.metrics_table(spark, folder)
    groups = [r.parameter_group for r in metrics.where("eod_date = DATE '2025-10-08'").select("parameter_group").dropna().distinct().orderBy("parameter_group").limit(3).collect()]
    found = variance_jobs.compare_groups(metrics, None, date(2025, 10, 8), "2025-10-08", groups).collect()
    assert {r.parameter_group for r in found} == set(groups)
    assert all(r.delta_raw_hours in (0.0, None) for r in found)


def test_results_come_in_reading_order(spark, folder):
    found = sql_jobs.sort_results(spark, folder).collect()
    tables = {name: [r for r in found if r.result == name] for name in ("groups", "partitions", "dates")}
    assert found == [r for part in tables.values() for r in part] and all(tables.values())
    last = lambda value: (value is None, value or "")
    assert tables["groups"] == sorted(tables["groups"], key=lambda r: (last(r.parameter_group), r.region))
    assert tables["partitions"] == sorted(tables["partitions"], key=lambda r: (-r.eod_date.toordinal(), r.table_name, r.region))
    assert tables["dates"] == sorted(tables["dates"], key=lambda r: r.eod_date)


def test_checks_pass_the_rest_on(spark, folder, monkeypatch, workdir):
    from varlake.sources import scratch

    monkeypatch.setattr(scratch, "scratch_path", lambda _, name: f"{workdir}/{name}")
    findings = {r.request_id for r in metrics_jobs.request_validate(spark, folder).collect()}
    runnable = {r.request_id for r in spark.read.parquet(f"{workdir}/checked-requests/runnable").collect()}
    assert not findings & runnable and findings | runnable == {r.request_id for r in rows(spark, folder, "run_requests")}
    bad = sum(r.copies for r in _written(spark, metrics_jobs.metrics_validate(spark, folder), f"{workdir}/checked-metrics/quarantine"))
    assert bad + spark.read.parquet(f"{workdir}/checked-metrics/clean").count() == len(rows(spark, folder, "batch_metrics"))


def _written(spark, result, path):
    result.collect()
    return spark.read.parquet(path).collect()
