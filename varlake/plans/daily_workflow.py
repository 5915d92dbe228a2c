"""The daily round: sync the catalog, report its volume, and answer a query that sees the new files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from varlake.operators import catalog as cat
from varlake.plans import catalog_sync
from varlake.plans.indexed_query import indexed_query


def sync_and_query(
    spark: SparkSession, storage: DataFrame, catalog_path: str, report_path: str, table_root: str, table: str, locate: Callable | None = None, **query
) -> DataFrame:
    """Profiles the files of never-tracked table-dates, writes the synced catalog's volume report as Parquet to
    ``report_path``, and runs an indexed query on it.

    ``storage`` holds the data files now stored, as :func:`catalog_sync.lake_storage` lists them. Report and
    query use the version that this sync left, even if another one is published meanwhile. ``query`` and
    ``locate`` are as for :func:`indexed_query`.
    """
    catalog_sync.apply_plan(spark, catalog_path, catalog_sync.sync_plan(storage, catalog_sync.read_catalog(spark, catalog_path)), locate)
    catalog = catalog_sync.read_catalog(spark, catalog_path)
    cat.summary(catalog).write.mode("overwrite").parquet(report_path)
    return indexed_query(spark, catalog, table_root, table, locate=locate, **query)
