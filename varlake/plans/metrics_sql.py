"""Reference SQL (DuckDB dialect) for the metrics checks and histories."""

from __future__ import annotations

_ROWS = """
SELECT region, eod_date,
       parameter_group IS NULL OR instance_name IS NULL OR model_name IS NULL AS null_key,
       COALESCE(isnan(calc_node_raw_hours) OR isnan(model_cpu_hours) OR isnan(security_count_thousands), false)
         AS nan_measure,
       row_number() OVER (PARTITION BY region, eod_date, parameter_group, instance_name, model_name,
                          calc_node_raw_hours, model_cpu_hours, security_count_thousands, source_file, loaded_at) > 1
         AS exact_repeat
FROM batch_metrics"""

VALIDATION_COUNTS_SQL = f"""WITH r AS ({_ROWS})
SELECT region, eod_date, 'null_key' AS reason, COUNT(*) AS rows FROM r WHERE null_key GROUP BY ALL
UNION ALL SELECT region, eod_date, 'nan_measure', COUNT(*) FROM r WHERE nan_measure GROUP BY ALL
UNION ALL SELECT region, eod_date, 'exact_repeat', COUNT(*) FROM r WHERE exact_repeat GROUP BY ALL"""

LATE_ROWS_SQL = """SELECT region, eod_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE loaded_at >= CAST(eod_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       MAX(loaded_at) AS last_loaded_at
FROM batch_metrics GROUP BY ALL"""

REQUEST_FINDINGS_SQL = """WITH present AS (SELECT DISTINCT region, eod_date FROM batch_metrics),
r AS (SELECT *, region IS NOT NULL AND region <> '' AS named FROM run_requests),
f AS (
  SELECT request_id, 'same_date' AS finding FROM r WHERE baseline_date = compare_date
  UNION ALL SELECT request_id, 'compare_before_baseline' FROM r WHERE compare_date < baseline_date
  UNION ALL SELECT request_id, 'unknown_region' FROM r
            WHERE named AND NOT EXISTS (SELECT 1 FROM present p WHERE p.region = r.region)
  UNION ALL SELECT request_id, 'no_baseline_data' FROM r
            WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.eod_date = r.baseline_date AND (NOT r.named OR p.region = r.region))
  UNION ALL SELECT request_id, 'no_compare_data' FROM r
            WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.eod_date = r.compare_date AND (NOT r.named OR p.region = r.region))
  UNION ALL SELECT request_id, 'bad_threshold' FROM r
            WHERE isnan(pct_threshold) OR pct_threshold < 0
               OR COALESCE(isnan(raw_delta_threshold) OR raw_delta_threshold < 0, false)
               OR COALESCE(isnan(cpu_delta_threshold) OR cpu_delta_threshold < 0, false)
               OR COALESCE(isnan(sec_delta_threshold) OR sec_delta_threshold < 0, false)
  UNION ALL SELECT request_id, 'bad_top_k' FROM r WHERE top_k IS NULL OR top_k < 1)
SELECT * FROM f"""

GROUP_HISTORY_SQL = """WITH d AS (
  SELECT region, parameter_group, eod_date,
         SUM(CASE WHEN isnan(calc_node_raw_hours) THEN NULL ELSE calc_node_raw_hours END) AS raw_hours,
         SUM(CASE WHEN isnan(model_cpu_hours) THEN NULL ELSE model_cpu_hours END) AS model_cpu_hours,
         SUM(CASE WHEN isnan(security_count_thousands) THEN NULL ELSE security_count_thousands END) AS security_thousands
  FROM batch_metrics WHERE parameter_group IS NOT NULL GROUP BY ALL)
SELECT *, lag(eod_date) OVER w AS prev_date, raw_hours - lag(raw_hours) OVER w AS delta_raw_hours
FROM d WINDOW w AS (PARTITION BY region, parameter_group ORDER BY eod_date)"""

MODEL_CPU_HISTORY_SQL = """WITH d AS (
  SELECT model_name, eod_date,
         SUM(CASE WHEN isnan(model_cpu_hours) THEN NULL ELSE model_cpu_hours END) AS cpu_hours,
         COUNT(DISTINCT instance_name) AS instances
  FROM batch_metrics WHERE model_name IS NOT NULL GROUP BY ALL)
SELECT *, lag(eod_date) OVER w AS prev_date, cpu_hours - lag(cpu_hours) OVER w AS delta_cpu_hours
FROM d WINDOW w AS (PARTITION BY model_name ORDER BY eod_date)"""

PATH_PARTITIONS_SQL = """WITH f AS (SELECT DISTINCT source_file FROM batch_metrics),
p AS (SELECT source_file,
             url_decode(NULLIF(regexp_extract(source_file, '(^|/)region=([^/]+)/', 2), '')) AS region,
             regexp_extract(source_file, '(^|/)eod[-_]date=([^/]*)/', 2) AS d FROM f)
SELECT source_file, region,
       CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END
         AS eod_date
FROM p"""

DAILY_TOTALS_SQL = """SELECT region, eod_date, COUNT(*) AS rows,
       SUM(CASE WHEN isnan(calc_node_raw_hours) THEN NULL ELSE calc_node_raw_hours END) AS raw_hours,
       SUM(CASE WHEN isnan(model_cpu_hours) THEN NULL ELSE model_cpu_hours END) AS model_cpu_hours,
       SUM(CASE WHEN isnan(security_count_thousands) THEN NULL ELSE security_count_thousands END) AS security_thousands
FROM batch_metrics GROUP BY ALL"""
