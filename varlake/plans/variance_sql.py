"""Reference SQL (DuckDB dialect) for jobs that select or add up metric rows.

Tests run each statement over the same tables, registered as views under their table names, and
compare the rows with the Spark job's.
"""

from __future__ import annotations


_CLEAN_METRICS = """
  SELECT region, eod_date, parameter_group, instance_name, model_name,
         CASE WHEN isnan(calc_node_raw_hours) THEN NULL ELSE calc_node_raw_hours END AS raw,
         CASE WHEN isnan(model_cpu_hours) THEN NULL ELSE model_cpu_hours END AS cpu,
         CASE WHEN isnan(security_count_thousands) THEN NULL ELSE security_count_thousands END AS sec
  FROM batch_metrics"""


def _request_side(side: str, date_column: str) -> str:
    return f"""
SELECT r.request_id, '{side}' AS side, m.region, m.eod_date, m.parameter_group, m.instance_name, m.model_name,
       m.calc_node_raw_hours, m.model_cpu_hours, m.security_count_thousands
FROM run_requests r
JOIN batch_metrics m ON m.eod_date = r.{date_column} AND (r.region IS NULL OR r.region = '' OR m.region = r.region)"""


REQUEST_ROWS_SQL = _request_side("baseline", "baseline_date") + "\nUNION ALL" + _request_side("compare", "compare_date")

SNAPSHOT_SUMS_BY_KEY_SQL = f"""WITH m AS ({_CLEAN_METRICS})
SELECT region, eod_date, parameter_group, instance_name, model_name,
       SUM(raw) AS raw_hours, SUM(cpu) AS model_cpu_hours, SUM(sec) AS security_thousands, COUNT(*) AS rows
FROM m GROUP BY ALL"""

SNAPSHOT_SUMS_BY_GROUP_SQL = f"""WITH m AS ({_CLEAN_METRICS})
SELECT region, eod_date, parameter_group, SUM(raw) AS raw_hours, SUM(sec) AS security_thousands
FROM m GROUP BY ALL"""

SNAPSHOT_ROWS_SQL = "SELECT * FROM batch_metrics WHERE eod_date = DATE '2025-10-08' AND region = 'nam'"

WATCHLIST_ROWS_SQL = """SELECT * FROM batch_metrics
WHERE parameter_group IN (SELECT parameter_group FROM parameter_groups WHERE watchlist = 'daily_core')"""

METRICS_ROWS_SQL = """SELECT region, eod_date, parameter_group, instance_name, model_name, calc_node_raw_hours,
       model_cpu_hours, security_count_thousands, source_file, loaded_at FROM batch_metrics"""
