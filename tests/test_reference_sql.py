"""Jobs against their reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the table copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
import support

from varlake.plans import lake_jobs, lake_sql, metrics_jobs, metrics_sql, sql_jobs, variance_jobs, variance_sql

CASES = [
    (variance_jobs.join_run_parameters, variance_sql.REQUEST_ROWS_SQL),
    (variance_jobs.agg_snapshot_by_key, variance_sql.SNAPSHOT_SUMS_BY_KEY_SQL),
    (variance_jobs.agg_snapshot_by_group, variance_sql.SNAPSHOT_SUMS_BY_GROUP_SQL),
    (variance_jobs.filter_snapshot_rows, variance_sql.SNAPSHOT_ROWS_SQL),
    (variance_jobs.filter_group_list, variance_sql.WATCHLIST_ROWS_SQL),
    (sql_jobs.scan_named_view, metrics_sql.DAILY_TOTALS_SQL),
    (metrics_jobs.scan_path_partitions, metrics_sql.PATH_PARTITIONS_SQL),
    (metrics_jobs.metrics_validate, metrics_sql.VALIDATION_COUNTS_SQL),
    (metrics_jobs.metrics_late_rows, metrics_sql.LATE_ROWS_SQL),
    (metrics_jobs.request_validate, metrics_sql.REQUEST_FINDINGS_SQL),
    (metrics_jobs.group_move_history, metrics_sql.GROUP_HISTORY_SQL),
    (metrics_jobs.model_cpu_trend, metrics_sql.MODEL_CPU_HISTORY_SQL),
    (lake_jobs.lake_discover_tables, lake_sql.DISCOVERED_TABLES_SQL),
    (lake_jobs.lake_discover_dates, lake_sql.STORED_DATES_SQL),
    (lake_jobs.lake_list_files, lake_sql.LISTED_FILES_SQL),
    (lake_jobs.lake_storage_summary, lake_sql.STORAGE_SUMMARY_SQL),
    (lake_jobs.lake_rewritten_files, lake_sql.REWRITTEN_FILES_SQL),
    (lake_jobs.lake_late_files, lake_sql.LATE_FILES_SQL),
    (lake_jobs.catalog_changed_files, lake_sql.CHANGED_FILES_SQL),
    (lake_jobs.catalog_health, lake_sql.CATALOG_HEALTH_SQL),
    (lake_jobs.catalog_missing_dates, lake_sql.MISSING_DATES_SQL),
    (lake_jobs.catalog_region_coverage, lake_sql.REGION_COVERAGE_SQL),
    (lake_jobs.catalog_upsert, lake_sql.UPSERT_STATUS_SQL),
    (lake_jobs.catalog_refresh_date, lake_sql.REFRESH_ACTIONS_SQL),
    (lake_jobs.catalog_sync, lake_sql.UNTRACKED_FILES_SQL),
    (lake_jobs.catalog_sync_rescan, lake_sql.RESCAN_ACTIONS_SQL),
    (lake_jobs.catalog_sync_replay, lake_sql.SYNC_REPLAY_SQL),
    (lake_jobs.catalog_audit, lake_sql.STATISTICS_AUDIT_SQL),
    (lake_jobs.catalog_summary, lake_sql.CATALOG_SUMMARY_SQL),
    (lake_jobs.catalog_tracked_dates, lake_sql.TRACKED_DATES_SQL),
    (lake_jobs.catalog_file_rows, lake_sql.FILE_ROWS_SQL),
    (lake_jobs.catalog_column_bounds, lake_sql.COLUMN_BOUNDS_SQL),
    (lake_jobs.catalog_partition_bounds, lake_sql.PARTITION_BOUNDS_SQL),
    (lake_jobs.catalog_repair_grain, lake_sql.REPAIRED_GRAIN_SQL),
    (lake_jobs.catalog_filter_partitions, lake_sql.PARTITION_ROWS_SQL),
    (lake_jobs.catalog_filter_stats, lake_sql.PASSING_ROW_GROUPS_SQL),
    (lake_jobs.catalog_candidate_files, lake_sql.CANDIDATE_FILES_SQL),
    (lake_jobs.catalog_skipping_ratio, lake_sql.SKIPPING_RATIO_SQL),
    (lake_jobs.indexed_query, lake_sql.INDEXED_ROWS_SQL),
    (lake_jobs.indexed_query_whole_files, lake_sql.INDEXED_WHOLE_FILES_SQL),
    (lake_jobs.filter_sql_predicate, lake_sql.PREDICATE_ROWS_SQL),
    (lake_jobs.account_exposure_daily, lake_sql.ACCOUNT_EXPOSURE_SQL),
]

_views = {}


def views(folder):
    if folder not in _views:
        _views[folder] = support.duckdb_views(folder)
    return _views[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    data = support.data_dir(folder)
    support.assert_same(job(spark, data), views(data), sql)
