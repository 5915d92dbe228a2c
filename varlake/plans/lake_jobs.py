"""Scheduled lake and catalog jobs over the stored listing runs and the catalog of a data folder.

Storage is the latest listing run (``lake_listing``); the catalog is ``file_catalog``. Each
function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varlake.operators import catalog as cat
from varlake.operators.audit import audit_statistics
from varlake.plans.params import AUDITED_COLUMNS, LAKE, LAKE_QUERY, REFRESH_DATE, ROW_PREDICATE, TRACKED_TABLE
from varlake.sources.listing import data_files, listing_run, stored_data_files, with_table
from varlake.sources.tables import read_table, written_side


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_listing")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_catalog")


def storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the latest listing run."""
    return stored_data_files(listing_table(spark, data_dir), LAKE.root, LAKE.current_run)


# -- storage -----------------------------------------------------------------------------------


def lake_discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the tables under the lake root, from any listed object (markers included)."""
    objects = with_table(listing_run(listing_table(spark, data_dir), LAKE.current_run), LAKE.root)
    return objects.where(F.col("table_name").isNotNull()).select("table_name").distinct()


def lake_discover_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot dates stored for one table in any region, ascending."""
    files = storage(spark, data_dir).where(F.col("table_name") == F.lit(TRACKED_TABLE))
    return files.select("eod_date").distinct().orderBy("eod_date")


def lake_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of one table and date across all regions, with sizes."""
    files = storage(spark, data_dir)
    one = files.where((F.col("table_name") == F.lit(TRACKED_TABLE)) & (F.col("eod_date") == F.lit(REFRESH_DATE)))
    return one.select("file_name", "file_size")


def lake_storage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per table, region and date in the latest listing."""
    return storage(spark, data_dir).groupBy("table_name", "region", "eod_date").agg(
        F.count(F.lit(1)).alias("num_files"), F.sum("file_size").alias("total_bytes")
    )


def lake_rewritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose size changed since the latest earlier run that listed them."""
    runs = listing_run(listing_table(spark, data_dir)).select("file_name", "listing_run", "file_size")
    order = Window.partitionBy("file_name").orderBy("listing_run")
    with_prev = runs.withColumn("old_size", F.lag("file_size").over(order))
    changed = with_prev.where(F.col("old_size").isNotNull() & (F.col("old_size") != F.col("file_size")))
    return changed.select("file_name", "listing_run", "old_size", F.col("file_size").alias("new_size"))


def catalog_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored data file with its table, region and date from the path and a load time."""
    from varlake.sources.footers import utc_now

    files = storage(spark, data_dir)
    return files.select("file_name", "table_name", "region", "eod_date", utc_now(spark).alias("last_updated"))


# -- storage against catalog -------------------------------------------------------------------


def catalog_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored data files the catalog does not know (``new``) or knows with another size."""
    return cat.changed_files(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: tracked, resized, deleted and never-profiled files."""
    return cat.health(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, date) pairs stored but absent from the catalog."""
    return cat.missing_dates(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored regions of tracked (table, date) pairs that the catalog lacks."""
    return cat.region_coverage(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-grain outcome of merging every changed file into the catalog."""
    return cat.upsert_status(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_refresh_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and remove actions of a refresh of one table and date."""
    files = storage(spark, data_dir).where(
        (F.col("table_name") == F.lit(TRACKED_TABLE)) & (F.col("eod_date") == F.lit(REFRESH_DATE))
    )
    catalog = catalog_table(spark, data_dir).where(
        (F.col("table_name") == F.lit(TRACKED_TABLE)) & (F.col("eod_date") == F.lit(REFRESH_DATE))
    )
    return cat.refresh_actions(files, catalog)


def catalog_sync_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and remove actions of a full resync over every date."""
    return cat.refresh_actions(storage(spark, data_dir), catalog_table(spark, data_dir))


def catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored data files an incremental sync profiles: those of never-tracked (table, date) pairs."""
    files = cat.untracked_files(storage(spark, data_dir), catalog_table(spark, data_dir))
    return files.select("table_name", "region", "eod_date", "file_name", "file_size")


def catalog_sync_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files an incremental sync profiles when run after each listing run from an empty catalog.

    A (table, date) becomes tracked at the first run that lists a data file for it, and is never
    revisited; so the replay is one set-based step: each pair's first run, then that run's files.
    """
    files = data_files(listing_run(listing_table(spark, data_dir)), LAKE.root)
    first = files.groupBy("table_name", "eod_date").agg(F.min("listing_run").alias("synced_run"))
    synced = files.join(written_side(first, "first-runs"), ["table_name", "eod_date"]).where(
        F.col("listing_run") == F.col("synced_run")
    )
    return synced.select("table_name", "region", "eod_date", "file_name", "file_size", "synced_run")


# -- catalog reports ---------------------------------------------------------------------------


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct files and total rows per table, region and date, newest first."""
    return cat.summary(catalog_table(spark, data_dir))


def catalog_tracked_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates the catalog holds for one table, ascending."""
    return cat.tracked_dates(catalog_table(spark, data_dir), TRACKED_TABLE)


def catalog_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued file: row groups, rows and columns."""
    return cat.file_rows(catalog_table(spark, data_dir))


def catalog_column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall numeric bounds of each column of each table."""
    return cat.column_bounds(catalog_table(spark, data_dir))


def catalog_partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bounds of each column per table, region and date, from catalog statistics: what a
    query needs to rule out whole partitions before looking at single files."""
    by = ("table_name", "region", "eod_date", "column_name")
    return cat.column_bounds(catalog_table(spark, data_dir), by)


def catalog_repair_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog cleaned to one row per file, row group and column."""
    return cat.repair_grain(catalog_table(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the queried table's files that lie outside the bounds the catalog has for them."""
    catalog = cat.repair_grain(catalog_table(spark, data_dir)).where(F.col("table_name") == F.lit(LAKE_QUERY.table))
    return audit_statistics(catalog, records_table(spark, data_dir), AUDITED_COLUMNS)


# -- catalog-pruned queries --------------------------------------------------------------------


def query_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    q = LAKE_QUERY
    return cat.filter_partitions(catalog_table(spark, data_dir), q.table, q.region, q.date_range)


def catalog_filter_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of the standard query's table, region and date range."""
    return query_partitions(spark, data_dir)


def catalog_filter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row groups whose statistics admit ``sales_amount <op> 5000``, for each operator."""
    return cat.passing_row_groups(query_partitions(spark, data_dir), LAKE_QUERY.column, LAKE_QUERY.value)


def catalog_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files an indexed query must read, for each operator."""
    return cat.candidate_files(query_partitions(spark, data_dir), LAKE_QUERY.column, LAKE_QUERY.value)


def catalog_skipping_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and row groups kept per partition by the standard statistics filter."""
    q = LAKE_QUERY
    rows = cat.filter_partitions(catalog_table(spark, data_dir), q.table)
    return cat.skipping_ratio(rows, q.column, q.op, q.value)


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_records")


def _chosen_records(spark: SparkSession, data_dir: str, whole_files: bool) -> DataFrame:
    from varlake.plans.indexed_query import records_of_chosen_files

    q = LAKE_QUERY
    return records_of_chosen_files(
        catalog_table(spark, data_dir),
        records_table(spark, data_dir),
        q.table,
        region=q.region,
        date_range=q.date_range,
        column_filter=(q.column, q.op, q.value),
        whole_files=whole_files,
    )


def indexed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the files the catalog cannot rule out, filtered by the standard predicate."""
    return _chosen_records(spark, data_dir, whole_files=False)


def indexed_query_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of each file the catalog chooses, without filtering rows."""
    return _chosen_records(spark, data_dir, whole_files=True)


def filter_sql_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows for which a trusted Spark SQL predicate is true."""
    return records_table(spark, data_dir).where(F.expr(ROW_PREDICATE))


def account_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of lake amounts and quantities per account and region.

    An account holding a large share of all rows stays one group: counts and sums are combined
    within each map task before the shuffle, so the hot account sends one partial row per task.
    """
    records = records_table(spark, data_dir)
    return records.groupBy("account_code", "region", "eod_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sales_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("quantity").alias("total_quantity"),
    )


def lake_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored data files that first appeared in a later listing run than their (table, date),
    the files an incremental sync run after every listing never profiles."""
    files = data_files(listing_run(listing_table(spark, data_dir)), LAKE.root)
    first_file = files.groupBy("file_name").agg(F.min("listing_run").alias("first_run"))
    first_pair = files.groupBy("table_name", "eod_date").agg(F.min("listing_run").alias("pair_first_run"))
    stored = storage(spark, data_dir).join(first_file, "file_name")
    late = stored.join(written_side(first_pair, "first-runs"), ["table_name", "eod_date"]).where(
        F.col("first_run") > F.col("pair_first_run")
    )
    return late.select("table_name", "region", "eod_date", "file_name", "first_run", "pair_first_run")
