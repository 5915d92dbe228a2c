"""The variance and comparison jobs against expectations worked out in plain Python.

Runs on the smallest scale and on the table copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime
from functools import lru_cache

import expected_variance as ev
import pytest
import support

from varlake.plans import variance_jobs as jobs


@lru_cache
def metrics(folder: str) -> ev.Metrics:
    return ev.Metrics(folder)


def top_groups(m):
    return ev.ranked(ev.scores(m.flagged()), 4, 5)


def as_of(m):
    return [x.row() for x in ev.Metrics(m.folder, datetime(2025, 10, 9, 6)).flagged()]


def owner_summary(m):
    owners = {g: (line, team) for g, line, team in m.table("parameter_groups", "parameter_group, business_line, owner_team")}
    found = defaultdict(list)
    for x in m.flagged():
        found[owners.get(x.key[1], (None, None))].append(x)
    return [
        (*owner, len(xs), len({x.key[1] for x in xs} - {None}), *ev.counts(xs)[2:], *(math.fsum(x.change[k] for x in xs) for k in range(3)))
        for owner, xs in found.items()
    ]


def flag_counts(m):
    found = defaultdict(list)
    for x in m.moves(region=None):
        found[x.key[0]].append(x)
    return [(r, *ev.counts(xs), sum(not x.was for x in xs), sum(not x.is_now for x in xs)) for r, xs in found.items()]


def sweep(m):
    moves, out = m.moves(), []
    for share in (0.05, 0.1, 0.2, 0.5, 1.0, 1.5):
        by_change = [any(map(ev.exceeds, x.change, ev.LIMITS)) for x in moves]
        by_ratio = [any(ev.exceeds(r, share) for r in x.ratio) for x in moves]
        out.append((share, len(moves), sum(map(max, by_change, by_ratio)), sum(r and not c for c, r in zip(by_change, by_ratio))))
    return out


def daily_series(m):
    days = defaultdict(list)
    for region, day in sorted(m.days):
        days[region].append(day)
    return [(r, old, new, *ev.counts(m.moves(old, new, r))) for r, ds in days.items() for old, new in zip(ds, ds[1:])]


def requests(m):
    """Each request's number, its flagged keys, and its rows."""
    columns = "request_id, region, baseline_date, compare_date, pct_threshold, raw_delta_threshold, cpu_delta_threshold, sec_delta_threshold, top_k"
    for number, region, old, new, share, *limits, top in m.table("run_requests", columns):
        limits = [default if given is None else given for given, default in zip(limits, ev.LIMITS)]
        moves = [x for x in m.moves(old, new, region) if any(x.flags(share, limits))]
        yield number, top, moves, [x.row(share, limits) for x in moves]


def signed(m):
    rows = [(g, name, w) for g, *ws, _, _ in top_groups(m) for name, w in zip(ev.MEASURES, ws)]
    return [(g, name, w, None if w is None else "up" if w >= 0 else "down", -20.0, 20.0) for g, name, w in rows]


def stacked(m):
    heights = [(g, [abs(w or 0.0) for w in ws]) for g, *ws, _, _ in top_groups(m)]
    return [(g, name, hs[k], sum(hs[:k], 0.0)) for g, hs in heights for k, name in enumerate(ev.MEASURES)]


def group_sums(m, region, day):
    """Raw hours and security counts per named group; a sum without any value is unknown."""
    values = defaultdict(lambda: ([], []))
    for r, d, group, *pair in m.table("batch_metrics", "region, eod_date, parameter_group, calc_node_raw_hours, security_count_thousands"):
        if d != day or group is None or region not in (None, r):
            continue
        for into, v in zip(values[r, group], pair):
            if v is not None and v == v:
                into.append(v)
    return {k: [math.fsum(v) if v else None for v in pair] for k, pair in values.items()}


def side_by_side(m, region="nam", groups=None):
    old, new = group_sums(m, region, date(2025, 9, 11)), group_sums(m, region, date(2025, 10, 14))
    out = []
    for key in old.keys() & new.keys():
        if groups is None or key[1] in groups:
            row = []
            for o, n in zip(old[key], new[key]):
                change = None if o is None or n is None else n - o
                row += [o, n, change, 100 * change / o if change is not None and o else None]
            out.append((*key, *row))
    return out


def watched(m):
    return {g for g, name in m.table("parameter_groups", "parameter_group, watchlist") if name == "daily_core"}


CASES = {
    jobs.join_snapshots_full: lambda m: [(*x.key, *x.row()[4:10]) for x in m.moves()],
    jobs.variance_deltas: lambda m: [(*x.key, *x.change) for x in m.moves()],
    jobs.variance_ratios: lambda m: [(*x.key, *x.ratio) for x in m.moves()],
    jobs.variance_flags: lambda m: [(*x.key, *x.flags(), any(x.flags())) for x in m.moves()],
    jobs.variance_flagged: lambda m: [x.row() for x in m.flagged()],
    jobs.variance_report_all_regions: lambda m: [x.row() for x in m.flagged(region=None)],
    jobs.variance_as_of: as_of,
    jobs.variance_group_score: lambda m: ev.scores(m.flagged()),
    jobs.top_groups_weighted: top_groups,
    jobs.agg_weighted_pct: lambda m: [
        (g, base, change, 100 * change / base if base else None)
        for g, xs in ev.by(m.flagged(), 1).items()
        for base, change in [(math.fsum(x.old[0] for x in xs), math.fsum(x.change[0] for x in xs))]
    ],
    jobs.agg_model_cpu: lambda m: ev.models(m.flagged()),
    jobs.top_models_cpu: lambda m: ev.ranked(ev.models(m.flagged()), 1, 5),
    jobs.report_signed_series: signed,
    jobs.report_stacked_series: stacked,
    jobs.variance_owner_summary: owner_summary,
    jobs.variance_flag_counts: flag_counts,
    jobs.variance_threshold_sweep: sweep,
    jobs.variance_daily_series: daily_series,
    jobs.variance_requests_batch: lambda m: [(n, *row) for n, _, _, rows in requests(m) for row in rows],
    jobs.request_top_groups: lambda m: [(n, *r) for n, top, xs, _ in requests(m) for r in ev.ranked(ev.scores(xs), 4, top)],
    jobs.request_top_models: lambda m: [(n, *r) for n, top, xs, _ in requests(m) for r in ev.ranked(ev.models(xs), 1, top)],
    jobs.two_date_compare: lambda m: [r[1:] for r in side_by_side(m, groups=watched(m))],
    jobs.two_date_compare_all_groups: lambda m: side_by_side(m, region=None),
    jobs.join_snapshots_inner: lambda m: [(r[1], r[2], r[3], r[6], r[7]) for r in side_by_side(m)],
    jobs.compare_pct_change: lambda m: [(r[1], r[5], r[9]) for r in side_by_side(m)],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_returns_what_is_expected(spark, job, folder):
    data = support.data_dir(folder)
    support.assert_rows(job(spark, data), CASES[job](metrics(data)))
