"""Reference SQL (DuckDB dialect) for the lake and catalog jobs.

Storage is the latest listing run; a data file is a non-empty ``.parquet`` object whose path holds
``region=<r>`` and a valid ``eod_date=`` / ``eod-date=`` date. Tests run these statements over the
same tables registered as views and compare the rows with the Spark jobs'.
"""

from __future__ import annotations

LAKE_ROOT = "s3://calc-lake-prod-7f3a/warehouse/"


def _objects(run: str = "listing_run = 4") -> str:
    return f"""
objs AS (SELECT DISTINCT file_name, file_size, listing_run FROM lake_listing WHERE {run}),
parsed AS (
  SELECT file_name, file_size, listing_run,
         NULLIF(regexp_extract(file_name, '^{LAKE_ROOT}([^/]+)/', 1), '') AS table_name,
         url_decode(regexp_extract(file_name, '(^|/)region=([^/]+)/', 2)) AS region,
         regexp_extract(file_name, '(^|/)eod[-_]date=([^/]*)/', 2) AS d
  FROM objs),
storage AS (
  SELECT file_name, file_size, listing_run, table_name, region, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS eod_date
  FROM parsed
  WHERE file_name LIKE '%.parquet' AND file_size > 0 AND region <> ''
    AND regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)"""


_STORAGE = _objects()

_STATES = """
cat AS (SELECT file_name, max(table_name) AS table_name, max(region) AS region, max(eod_date) AS eod_date,
               max(file_size) AS catalog_size FROM file_catalog GROUP BY file_name),
states AS (
  SELECT COALESCE(s.file_name, c.file_name) AS file_name,
         COALESCE(s.table_name, c.table_name) AS table_name,
         COALESCE(s.region, c.region) AS region,
         COALESCE(s.eod_date, c.eod_date) AS eod_date,
         s.file_name IS NOT NULL AS stored, c.file_name IS NOT NULL AS catalogued,
         s.file_size AS listed_size, c.catalog_size,
         EXISTS (SELECT 1 FROM file_catalog x WHERE x.file_name = s.file_name AND x.file_size = s.file_size) AS same_size
  FROM storage s FULL OUTER JOIN cat c ON s.file_name = c.file_name)"""

DISCOVERED_TABLES_SQL = f"""WITH {_STORAGE}
SELECT DISTINCT table_name FROM parsed WHERE table_name IS NOT NULL AND strpos(substr(file_name, {len(LAKE_ROOT) + 1}), '/') > 0"""

STORED_DATES_SQL = f"""WITH {_STORAGE}
SELECT DISTINCT eod_date FROM storage WHERE table_name = 'trade_positions' ORDER BY eod_date"""

LISTED_FILES_SQL = f"""WITH {_STORAGE}
SELECT file_name, file_size FROM storage WHERE table_name = 'trade_positions' AND eod_date = DATE '2025-10-08'"""

STORAGE_SUMMARY_SQL = f"""WITH {_STORAGE}
SELECT table_name, region, eod_date, COUNT(*) AS num_files, SUM(file_size)::BIGINT AS total_bytes
FROM storage GROUP BY ALL"""

REWRITTEN_FILES_SQL = """WITH objs AS (SELECT DISTINCT file_name, listing_run, file_size FROM lake_listing),
w AS (SELECT file_name, listing_run, lag(file_size) OVER (PARTITION BY file_name ORDER BY listing_run) AS old_size,
             file_size AS new_size FROM objs)
SELECT * FROM w WHERE old_size IS NOT NULL AND old_size <> new_size"""

CHANGED_FILES_SQL = f"""WITH {_STORAGE}, {_STATES}
SELECT file_name, listed_size AS file_size, table_name, region, eod_date,
       CASE WHEN NOT catalogued THEN 'new' ELSE 'resized' END AS change
FROM states WHERE stored AND (NOT catalogued OR NOT same_size)"""

CATALOG_HEALTH_SQL = f"""WITH {_STORAGE}, {_STATES}
SELECT table_name,
       COUNT(*) FILTER (WHERE catalogued) AS files_tracked,
       COUNT(*) FILTER (WHERE catalogued AND stored AND NOT same_size) AS files_resized,
       COUNT(*) FILTER (WHERE catalogued AND NOT stored) AS files_deleted,
       COUNT(*) FILTER (WHERE stored AND NOT catalogued) AS files_untracked
FROM states GROUP BY table_name"""

MISSING_DATES_SQL = f"""WITH {_STORAGE}
SELECT DISTINCT table_name, eod_date FROM storage
EXCEPT SELECT DISTINCT table_name, eod_date FROM file_catalog"""

REGION_COVERAGE_SQL = f"""WITH {_STORAGE}
SELECT table_name, eod_date, region, COUNT(*) AS files FROM storage s
WHERE EXISTS (SELECT 1 FROM file_catalog c WHERE c.table_name = s.table_name AND c.eod_date = s.eod_date)
  AND NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.table_name = s.table_name AND c.eod_date = s.eod_date
                  AND c.region = s.region)
GROUP BY ALL"""

UPSERT_STATUS_SQL = f"""WITH {_STORAGE}, {_STATES}
SELECT table_name, file_name,
       CASE WHEN stored AND (NOT catalogued OR NOT same_size) THEN listed_size ELSE catalog_size END AS file_size,
       CASE WHEN stored AND NOT catalogued THEN 'new'
            WHEN stored AND NOT same_size THEN 'replaced' ELSE 'kept' END AS status
FROM states WHERE catalogued OR stored AND NOT catalogued"""

_ACTIONS = """
SELECT CASE WHEN stored THEN 'profile' ELSE 'remove' END AS action, table_name, region, eod_date, file_name,
       CASE WHEN stored THEN listed_size ELSE catalog_size END AS file_size
FROM states
WHERE (stored AND (NOT catalogued OR NOT same_size)) OR (catalogued AND NOT stored)"""

REFRESH_ACTIONS_SQL = f"""WITH {_STORAGE}, {_STATES}, acts AS ({_ACTIONS})
SELECT * FROM acts WHERE table_name = 'trade_positions' AND eod_date = DATE '2025-10-08'"""

RESCAN_ACTIONS_SQL = f"WITH {_STORAGE}, {_STATES} {_ACTIONS}"

UNTRACKED_FILES_SQL = f"""WITH {_STORAGE}
SELECT table_name, region, eod_date, file_name, file_size FROM storage s
WHERE NOT EXISTS (SELECT 1 FROM file_catalog c WHERE c.table_name = s.table_name AND c.eod_date = s.eod_date)"""

SYNC_REPLAY_SQL = f"""WITH {_objects("TRUE")},
first AS (SELECT table_name, eod_date, MIN(listing_run) AS synced_run FROM storage GROUP BY ALL)
SELECT s.table_name, s.region, s.eod_date, s.file_name, s.file_size, f.synced_run
FROM storage s JOIN first f ON s.table_name = f.table_name AND s.eod_date = f.eod_date AND s.listing_run = f.synced_run"""

CATALOG_SUMMARY_SQL = """WITH rg AS (
  SELECT table_name, region, eod_date, file_name, row_group, MAX(row_group_rows) AS rows
  FROM file_catalog GROUP BY ALL)
SELECT table_name, region, eod_date, COUNT(DISTINCT file_name) AS num_files, SUM(rows)::BIGINT AS total_rows
FROM rg GROUP BY ALL ORDER BY eod_date DESC, table_name, region"""

TRACKED_DATES_SQL = """SELECT DISTINCT eod_date FROM file_catalog WHERE table_name = 'trade_positions' ORDER BY eod_date"""

FILE_ROWS_SQL = """WITH rg AS (SELECT file_name, row_group, MAX(table_name) AS table_name, MAX(row_group_rows) AS rows
                   FROM file_catalog GROUP BY ALL)
SELECT r.file_name, MAX(r.table_name) AS table_name, COUNT(*) AS row_groups, SUM(r.rows)::BIGINT AS rows,
       (SELECT COUNT(DISTINCT column_name) FROM file_catalog c WHERE c.file_name = r.file_name) AS columns
FROM rg r GROUP BY r.file_name"""

def _bounds(by: str) -> str:
    """Numeric bounds per ``by`` columns; integers and decimals compared exactly, doubles as doubles."""
    return f"""WITH n AS (
  SELECT * FROM file_catalog
  WHERE (logical_type IS NULL OR logical_type LIKE 'Decimal%') AND physical_type IN ('INT32', 'INT64', 'DOUBLE'))
SELECT {by},
       COALESCE(
         arg_min(statistics_min, TRY_CAST(statistics_min AS DECIMAL(38,10)))
           FILTER (WHERE physical_type <> 'DOUBLE' AND TRY_CAST(statistics_min AS DECIMAL(38,10)) IS NOT NULL),
         arg_min(statistics_min, TRY_CAST(statistics_min AS DOUBLE))
           FILTER (WHERE physical_type = 'DOUBLE' AND TRY_CAST(statistics_min AS DOUBLE) IS NOT NULL)) AS min_value,
       COALESCE(
         arg_max(statistics_max, TRY_CAST(statistics_max AS DECIMAL(38,10)))
           FILTER (WHERE physical_type <> 'DOUBLE' AND TRY_CAST(statistics_max AS DECIMAL(38,10)) IS NOT NULL),
         arg_max(statistics_max, TRY_CAST(statistics_max AS DOUBLE))
           FILTER (WHERE physical_type = 'DOUBLE' AND TRY_CAST(statistics_max AS DOUBLE) IS NOT NULL)) AS max_value,
       COUNT(DISTINCT (file_name, row_group)) FILTER (WHERE statistics_min IS NOT NULL AND statistics_max IS NOT NULL)
         AS row_groups_with_stats
FROM n GROUP BY {by}"""


COLUMN_BOUNDS_SQL = _bounds("table_name, column_name")

PARTITION_BOUNDS_SQL = _bounds("table_name, region, eod_date, column_name")

REPAIRED_GRAIN_SQL = """SELECT table_name, file_name, file_size, row_group, column_name, physical_type, logical_type,
       num_values, compression, statistics_min, statistics_max, region, eod_date, last_updated, row_group_rows
FROM file_catalog
QUALIFY row_number() OVER (
  PARTITION BY file_name, row_group, column_name
  ORDER BY last_updated DESC NULLS LAST, table_name DESC NULLS LAST, file_size DESC NULLS LAST,
           physical_type DESC NULLS LAST, logical_type DESC NULLS LAST, num_values DESC NULLS LAST,
           compression DESC NULLS LAST, statistics_min DESC NULLS LAST, statistics_max DESC NULLS LAST,
           region DESC NULLS LAST, eod_date DESC NULLS LAST, row_group_rows DESC NULLS LAST) = 1"""

_SELECTION = """sel AS (SELECT * FROM file_catalog WHERE table_name = 'trade_positions' AND region = 'emea'
                AND eod_date BETWEEN DATE '2025-10-06' AND DATE '2025-10-08')"""

PARTITION_ROWS_SQL = f"WITH {_SELECTION} SELECT * FROM sel"

# Row-group rules per operator for ``sales_amount <op> 5000``; a NULL or unreadable bound passes.
_PASS_RULES = (
    (">", "COALESCE(hi > 5000, true)"),
    (">=", "COALESCE(hi >= 5000, true)"),
    ("<", "COALESCE(lo < 5000, true)"),
    ("<=", "COALESCE(lo <= 5000, true)"),
    ("=", "COALESCE(lo <= 5000, true) AND COALESCE(hi >= 5000, true)"),
    ("!=", "NOT (COALESCE(lo = 5000, false) AND COALESCE(hi = 5000, false))"),
)
_OPS = """b AS (SELECT *, TRY_CAST(statistics_min AS DECIMAL(38,10)) AS lo, TRY_CAST(statistics_max AS DECIMAL(38,10)) AS hi
      FROM sel WHERE column_name = 'sales_amount'),
passing AS (
""" + "\n  UNION ALL\n".join(f"  SELECT '{op}' AS op, file_name, row_group FROM b WHERE {rule}" for op, rule in _PASS_RULES) + ")"

PASSING_ROW_GROUPS_SQL = f"WITH {_SELECTION}, {_OPS} SELECT DISTINCT op, file_name, row_group FROM passing"

CANDIDATE_FILES_SQL = f"""WITH {_SELECTION}, {_OPS},
no_stats AS (SELECT DISTINCT file_name FROM sel
             WHERE file_name NOT IN (SELECT file_name FROM sel WHERE column_name = 'sales_amount'))
SELECT DISTINCT op, file_name FROM passing
""" + "\n".join(f"UNION SELECT '{op}', file_name FROM no_stats" for op, _ in _PASS_RULES)

SKIPPING_RATIO_SQL = """WITH sel AS (SELECT * FROM file_catalog WHERE table_name = 'trade_positions'),
per_file AS (
  SELECT region, eod_date, file_name,
         COUNT(DISTINCT row_group) AS rgs,
         COUNT(DISTINCT row_group) FILTER (WHERE column_name = 'sales_amount'
             AND COALESCE(TRY_CAST(statistics_max AS DECIMAL(38,10)) > 5000, true)) AS rgs_kept,
         bool_or(column_name = 'sales_amount' AND COALESCE(TRY_CAST(statistics_max AS DECIMAL(38,10)) > 5000, true))
           OR NOT bool_or(column_name = 'sales_amount') AS kept
  FROM sel GROUP BY ALL)
SELECT region, eod_date, COUNT(*) AS files, COUNT(*) FILTER (WHERE kept) AS files_kept,
       SUM(rgs)::BIGINT AS row_groups, SUM(rgs_kept)::BIGINT AS row_groups_kept
FROM per_file GROUP BY ALL"""

_CHOSEN = f"""{_SELECTION},
chosen AS (SELECT file_name FROM sel GROUP BY file_name
           HAVING bool_or(column_name = 'sales_amount' AND COALESCE(TRY_CAST(statistics_max AS DECIMAL(38,10)) > 5000, true))
               OR NOT bool_or(column_name = 'sales_amount'))"""

INDEXED_ROWS_SQL = f"""WITH {_CHOSEN}
SELECT * FROM lake_records WHERE file_name IN (SELECT file_name FROM chosen) AND sales_amount > 5000"""

INDEXED_WHOLE_FILES_SQL = f"""WITH {_CHOSEN}
SELECT * FROM lake_records WHERE file_name IN (SELECT file_name FROM chosen)"""

PREDICATE_ROWS_SQL = "SELECT * FROM lake_records WHERE sales_amount > 1000 AND quantity < 0"

ACCOUNT_EXPOSURE_SQL = """SELECT account_code, region, eod_date, COUNT(*) AS rows,
       CAST(SUM(sales_amount) AS DECIMAL(28,2)) AS total_amount, SUM(quantity)::BIGINT AS total_quantity
FROM lake_records GROUP BY ALL"""

OBJECT_HISTORY_SQL = """WITH objs AS (SELECT DISTINCT file_name, listing_run, file_size FROM lake_listing)
SELECT file_name, MIN(listing_run) AS first_run, MAX(listing_run) AS last_run,
       arg_max(file_size, listing_run) AS last_size, COUNT(DISTINCT file_size) AS versions
FROM objs GROUP BY file_name"""

_CANDIDATES_GT = f"""{_SELECTION},
gt AS (SELECT file_name FROM sel GROUP BY file_name
       HAVING bool_or(column_name = 'sales_amount' AND COALESCE(TRY_CAST(statistics_max AS DECIMAL(38,10)) > 5000, true))
           OR NOT bool_or(column_name = 'sales_amount'))"""

LISTED_FILE_ROWS_SQL = f"""WITH {_CANDIDATES_GT}
SELECT record_id, account_code, instrument, sales_amount, quantity, booked_at, region, eod_date
FROM lake_records WHERE file_name IN (SELECT file_name FROM gt)"""

FOOTER_STATS_SQL = """
SELECT file_name, 'record_id' AS column_name, COUNT(*) AS rows, COUNT(record_id) AS num_values,
       CAST(MIN(record_id) AS VARCHAR) AS statistics_min, CAST(MAX(record_id) AS VARCHAR) AS statistics_max
FROM lake_records GROUP BY file_name
UNION ALL
SELECT file_name, 'account_code', COUNT(*), COUNT(account_code), MIN(account_code), MAX(account_code)
FROM lake_records GROUP BY file_name
UNION ALL
SELECT file_name, 'sales_amount', COUNT(*), COUNT(sales_amount),
       CAST(MIN(sales_amount) AS VARCHAR), CAST(MAX(sales_amount) AS VARCHAR)
FROM lake_records GROUP BY file_name
UNION ALL
SELECT file_name, 'quantity', COUNT(*), COUNT(quantity), CAST(MIN(quantity) AS VARCHAR), CAST(MAX(quantity) AS VARCHAR)
FROM lake_records GROUP BY file_name"""

LATE_FILES_SQL = f"""WITH {_objects("TRUE")},
ff AS (SELECT file_name, MIN(listing_run) AS first_run FROM storage GROUP BY file_name),
fp AS (SELECT table_name, eod_date, MIN(listing_run) AS pair_first_run FROM storage GROUP BY ALL)
SELECT s.table_name, s.region, s.eod_date, s.file_name, ff.first_run, fp.pair_first_run
FROM storage s JOIN ff USING (file_name) JOIN fp ON s.table_name = fp.table_name AND s.eod_date = fp.eod_date
WHERE s.listing_run = 4 AND ff.first_run > fp.pair_first_run"""


def _audited(column: str, low: str, high: str) -> str:
    """Audit of one column; ``low`` and ``high`` read its bounds in its type."""
    return f"""
SELECT b.file_name, '{column}' AS column_name, b.catalog_values, COUNT(r.{column}) AS held_values,
       COUNT(*) FILTER (WHERE r.{column} < b.low OR r.{column} > b.high) AS outside_values
FROM (SELECT file_name, SUM(num_values)::BIGINT AS catalog_values, CASE WHEN COUNT({low}) = COUNT(*) THEN MIN({low}) END AS low,
             CASE WHEN COUNT({high}) = COUNT(*) THEN MAX({high}) END AS high
      FROM clean WHERE column_name = '{column}' GROUP BY file_name) b
LEFT JOIN lake_records r ON r.file_name = b.file_name GROUP BY ALL"""


_NUMBER = ("TRY_CAST(statistics_min AS DECIMAL(38, 2))", "TRY_CAST(statistics_max AS DECIMAL(38, 2))")
_WHOLE_SECOND = "CASE WHEN statistics_max NOT LIKE '%.%' THEN INTERVAL 999999 MICROSECOND ELSE INTERVAL 0 SECOND END"
STATISTICS_AUDIT_SQL = """WITH latest AS (
  SELECT * FROM file_catalog QUALIFY row_number() OVER (PARTITION BY file_name, row_group, column_name ORDER BY last_updated DESC, table_name DESC) = 1),
clean AS (SELECT * FROM latest WHERE table_name = 'trade_positions')""" + " UNION ALL ".join(
    [
        *[_audited(c, "statistics_min", "statistics_max") for c in ("account_code", "instrument")],
        *[_audited(c, *_NUMBER) for c in ("sales_amount", "quantity", "record_id")],
        _audited("booked_at", "TRY_CAST(statistics_min AS TIMESTAMP)", f"TRY_CAST(statistics_max AS TIMESTAMP) + {_WHOLE_SECOND}"),
    ]
)
