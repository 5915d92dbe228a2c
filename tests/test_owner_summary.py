"""Routing flagged keys to the owners of their parameter groups, on hand-built rows."""

from __future__ import annotations

import os
from datetime import date, datetime

from varlake.plans import variance_jobs

B, C = date(2025, 10, 1), date(2025, 10, 8)
METRICS = (
    "region string, eod_date date, parameter_group string, instance_name string, model_name string, "
    "calc_node_raw_hours double, model_cpu_hours double, security_count_thousands double"
)
GROUPS = "parameter_group string, business_line string, owner_team string, watchlist string, description string, created_at timestamp"
T = datetime(2025, 1, 1)


def test_flagged_keys_reach_their_owners_and_unknown_groups_stay_counted(spark, workdir):
    metrics = [
        # g_rates: two flagged keys (raw +100%, cpu +50), one quiet key
        ("nam", B, "g_rates", "i1", "m1", 10.0, 1.0, 1.0),
        ("nam", C, "g_rates", "i1", "m1", 20.0, 1.0, 1.0),
        ("nam", B, "g_rates", "i2", "m1", 100.0, 100.0, 1.0),
        ("nam", C, "g_rates", "i2", "m1", 100.0, 150.0, 1.0),
        ("nam", B, "g_rates", "i3", "m1", 100.0, 100.0, 100.0),
        ("nam", C, "g_rates", "i3", "m1", 101.0, 100.0, 100.0),
        # a case variant of a catalogued group, and a NULL group: both unowned
        ("nam", B, "G_RATES", "i1", "m1", 10.0, 1.0, 1.0),
        ("nam", C, "G_RATES", "i1", "m1", 30.0, 1.0, 1.0),
        ("nam", C, None, "i1", "m1", 50.0, 1.0, 1.0),
        # a group whose owning team is not recorded
        ("nam", B, "g_fx", "i1", "m1", 10.0, 1.0, 1.0),
        ("nam", C, "g_fx", "i1", "m1", 10.0, 1.0, 30.0),
        # another region is not part of the comparison
        ("emea", B, "g_rates", "i1", "m1", 1.0, 1.0, 1.0),
        ("emea", C, "g_rates", "i1", "m1", 99.0, 1.0, 1.0),
    ]
    groups = [
        ("g_rates", "markets", "risk-quant", "daily_core", None, T),
        ("g_fx", "treasury", None, None, "  fx  ", T),
        ("g_idle", "finance", "grid-ops", None, None, T),
    ]
    spark.createDataFrame(metrics, METRICS).write.parquet(os.path.join(workdir, "batch_metrics.parquet"))
    spark.createDataFrame(groups, GROUPS).write.parquet(os.path.join(workdir, "parameter_groups.parquet"))

    got = {(r.business_line, r.owner_team): r for r in variance_jobs.variance_owner_summary(spark, workdir).collect()}
    assert set(got) == {("markets", "risk-quant"), ("treasury", None), (None, None)}
    rates = got[("markets", "risk-quant")]
    assert (rates.flagged_keys, rates.groups, rates.raw_flags, rates.cpu_flags, rates.sec_flags) == (2, 1, 1, 1, 0)
    assert (rates.delta_raw_hours, rates.delta_model_cpu_hours) == (10.0, 50.0)
    unowned = got[(None, None)]
    assert (unowned.flagged_keys, unowned.groups, unowned.delta_raw_hours) == (2, 1, 70.0)
    fx = got[("treasury", None)]
    assert (fx.flagged_keys, fx.sec_flags, fx.delta_security_thousands) == (1, 1, 29.0)
