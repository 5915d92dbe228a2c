"""The stream of flag changes against plain Python, over a whole table that arrives day by day, with a restart between."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import defaultdict

import duckdb
import support
from pyspark.sql import functions as F

from varlake.streaming.flag_changes import start_flag_changes

REPORT = dt.datetime(2025, 10, 9, 6)
OLD, NEW = dt.date(2025, 10, 1), dt.date(2025, 10, 8)


def expected_changes(path):
    """One row per key with a flag at report time, then one per later load time that changes any of its flags."""
    rows = duckdb.execute(
        "SELECT region, parameter_group, instance_name, model_name, loaded_at, eod_date, calc_node_raw_hours, model_cpu_hours, security_count_thousands "
        f"FROM read_parquet('{path}') WHERE eod_date IN ('{OLD}', '{NEW}') ORDER BY loaded_at").fetchall()
    keys = defaultdict(list)
    for *key, loaded, day, a, b, c in rows:
        if None not in key:
            keys[tuple(key)].append((loaded, day, [0 if v is None or math.isnan(v) else v for v in (a, b, c)]))
    found = []
    for key, events in keys.items():
        flags = [False] * 3
        for at in sorted({REPORT, *(e[0] for e in events if e[0] > REPORT)}):
            held = [e for e in events if e[0] <= at]
            sums = [[math.fsum(e[2][k] for e in held if e[1] == day) for k in range(3)] for day in (OLD, NEW)]
            now = flags_of(*sums)
            if now != flags:
                found.append((*key, at, *now))
            flags = now
    return found


def flags_of(old, new):
    limits = (10, 5, 10)
    over = lambda value, limit: abs(value) > limit * (1 + 1e-12)
    return [over(b - a, limit) or bool(a) and over((b - a) / a, 0.2) for a, b, limit in zip(old, new, limits)]


def arrive(table, days, folder):
    """One file per load day, in order of arrival."""
    for day in days:
        own = table.where(F.to_date("loaded_at") == F.lit(day)).coalesce(1)
        own.write.parquet(f"{folder}/{day}")
        for name in os.listdir(f"{folder}/{day}"):
            os.utime(f"{folder}/{day}/{name}", (time.time(), time.time() - 10_000 + 10 * (day - dt.date(2025, 9, 1)).days))


def test_changes_match_a_plain_version_after_a_restart(spark, workdir):
    path = f"{support.data_dir('sf0.001')}/batch_metrics.parquet"
    table = spark.read.parquet(path).where(F.col("eod_date").isin(OLD, NEW))
    days = sorted(r[0] for r in table.select(F.to_date("loaded_at")).distinct().collect())
    source, out = f"{workdir}/source", f"{workdir}/changes"
    for part in (days[: len(days) // 2], days[len(days) // 2 :], []):
        arrive(table, part, source)
        start_flag_changes(spark, source, table.schema, f"{workdir}/checkpoint", out, REPORT, files_per_trigger=4).awaitTermination()
    expected = expected_changes(path)
    assert len({e[4] for e in expected}) > 2
    support.assert_rows(spark.read.parquet(out), expected)
