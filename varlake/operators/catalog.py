"""Operators on the footer-statistics catalog and on its difference from storage.

The catalog holds one row per file, row group and column (``CATALOG_COLUMNS``). Comparing it with
storage happens at file grain: the catalog is first reduced to one row per file (a partial
aggregation that collapses row groups, columns and repeated rows on the map side), then
full-outer-joined with the stored data files on ``file_name``. Both sides arrive hash-partitioned
on that key, so the comparison costs one shuffle of each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("row_group", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("physical_type", T.StringType()),
        T.StructField("logical_type", T.StringType()),
        T.StructField("num_values", T.LongType()),
        T.StructField("compression", T.StringType()),
        T.StructField("statistics_min", T.StringType()),
        T.StructField("statistics_max", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("eod_date", T.DateType()),
        T.StructField("last_updated", T.TimestampNTZType()),
        T.StructField("row_group_rows", T.LongType()),
    ]
)
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)
GRAIN = ("file_name", "row_group", "column_name")

OPERATORS = (">", ">=", "<", "<=", "=", "!=")
"""Comparison operators a statistics filter accepts."""


# -- partitions and statistics -----------------------------------------------------------------


def filter_partitions(catalog: DataFrame, table: str, region: str | None = None, date_range=None) -> DataFrame:
    """Catalog rows of one table, one region (exact; ``None`` or ``""`` for all) and an inclusive
    date range (``None`` for all dates)."""
    rows = catalog.where(F.col("table_name") == F.lit(table))
    if region:
        rows = rows.where(F.col("region") == F.lit(region))
    if date_range:
        lo, hi = date_range
        rows = rows.where(F.col("eod_date").between(F.lit(lo), F.lit(hi)))
    return rows


def _typed(text: Column, kind: Column, target: str) -> Column:
    return F.when(kind == F.lit(target), text.try_cast(_KIND_TYPES[target]))


_KIND_TYPES = {"decimal": "decimal(38,10)", "double": "double", "date": "date", "timestamp": "timestamp_ntz"}


def value_kind(physical: Column, logical: Column) -> Column:
    """How statistics text of a column compares: ``decimal`` for integers and decimals (exactly,
    beyond 2^53), ``double`` for floating point, ``date``, ``timestamp`` or ``text``."""
    logical = F.coalesce(logical, F.lit(""))
    return (
        F.when(logical.startswith("Decimal"), F.lit("decimal"))
        .when(logical.startswith("Timestamp"), F.lit("timestamp"))
        .when(logical.startswith("Date"), F.lit("date"))
        .when(physical.isin("INT32", "INT64"), F.lit("decimal"))
        .when(physical.isin("FLOAT", "DOUBLE"), F.lit("double"))
        .otherwise(F.lit("text"))
    )


def _compare(op: str, a: Column, b: Column) -> Column:
    return {
        ">": a > b,
        ">=": a >= b,
        "<": a < b,
        "<=": a <= b,
        "=": a == b,
    }[op]


def typed_bound(text: Column, dtype: T.DataType, upper: bool = False) -> Column:
    """A bound in the column's type. A largest time in whole seconds reaches to the end of its second;
    NaN says nothing about the other values and counts as unknown."""
    value = text.try_cast(dtype)
    if upper and isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(text.contains("."), value).otherwise(value + F.expr("INTERVAL '0.999999' SECOND"))
    return F.when(~F.isnan(value), value) if isinstance(dtype, (T.FloatType, T.DoubleType)) else value


def _typed_bound_passes(op: str, value, dtype: T.DataType) -> Column:
    lo, hi = typed_bound(F.col("statistics_min"), dtype), typed_bound(F.col("statistics_max"), dtype, upper=True)
    v = F.lit(str(value)).cast(dtype)
    only_v = F.coalesce((lo == v) & (hi == v), F.lit(False))
    tests = {">": hi > v, ">=": hi >= v, "<": lo < v, "<=": lo <= v, "!=": ~only_v}
    unknown = F.lit(True)
    return F.coalesce(lo <= v, unknown) & F.coalesce(hi >= v, unknown) if op == "=" else F.coalesce(tests[op], unknown)


def bound_passes(
    op: str, value, lo: Column | None = None, hi: Column | None = None, kind: Column | None = None, dtype: T.DataType | None = None
) -> Column:
    """Whether a row group whose bounds are ``lo`` / ``hi`` (statistics text) can hold a value
    satisfying ``column <op> value``.

    ``>``/``>=`` test the maximum, ``<``/``<=`` the minimum, ``=`` needs ``min <= v <= max`` and
    ``!=`` fails only when both bounds equal ``v``. Each bound is compared in the column's own type;
    a NULL bound, or one that cannot be read in that type, never rules a row group out. The type is
    ``dtype`` if given, else what the catalog's type names say.
    """
    if op not in OPERATORS:
        raise ValueError(f"unsupported operator {op!r}; use one of {OPERATORS}")
    if dtype is not None:
        return _typed_bound_passes(op, value, dtype)
    lo = F.col("statistics_min") if lo is None else lo
    hi = F.col("statistics_max") if hi is None else hi
    kind = value_kind(F.col("physical_type"), F.col("logical_type")) if kind is None else kind
    v = F.lit(str(value))

    def test(cmp_op: str, bound: Column, bound_left: bool = True) -> Column:
        outcomes = []
        for target in _KIND_TYPES:
            b, val = _typed(bound, kind, target), _typed(v, kind, target)
            outcomes.append(_compare(cmp_op, b, val) if bound_left else _compare(cmp_op, val, b))
        text = F.when(kind == F.lit("text"), _compare(cmp_op, bound, v) if bound_left else _compare(cmp_op, v, bound))
        return F.coalesce(F.coalesce(*outcomes, text), F.lit(True))

    if op in (">", ">="):
        return test(op, hi)
    if op in ("<", "<="):
        return test(op, lo)
    if op == "=":
        return test("<=", lo) & test("<=", hi, bound_left=False)
    return ~test_equal(lo, v, kind) | ~test_equal(hi, v, kind)


def test_equal(bound: Column, v: Column, kind: Column) -> Column:
    """Whether a statistics bound is known to equal ``v`` in the column's type (false if unknown)."""
    outcomes = [_typed(bound, kind, t) == _typed(v, kind, t) for t in _KIND_TYPES]
    text = F.when(kind == F.lit("text"), bound == v)
    return F.coalesce(F.coalesce(*outcomes, text), F.lit(False))


def passing_row_groups(catalog: DataFrame, column: str, value, ops=OPERATORS) -> DataFrame:
    """For each operator, the distinct (file, row group) of ``column`` whose bounds admit
    ``column <op> value``: ``op``, ``file_name``, ``row_group``."""
    rows = catalog.where(F.col("column_name") == F.lit(column))
    passing = F.filter(
        F.array(*[F.when(bound_passes(op, value), F.lit(op)) for op in ops]), lambda x: x.isNotNull()
    )
    return rows.select(F.explode(passing).alias("op"), "file_name", "row_group").distinct()


def candidate_files(catalog: DataFrame, column: str, value, ops=OPERATORS, dtype: T.DataType | None = None) -> DataFrame:
    """For each operator, the files an indexed query must read: ``op``, ``file_name``.

    A file is a candidate when any of its ``column`` row groups passes, or when the catalog has no
    statistics row for ``column`` in that file (nothing rules it out). One aggregation per file.
    """
    on_column = F.col("column_name") == F.lit(column)
    per_file = catalog.groupBy("file_name").agg(
        F.max(on_column).alias("_has_column"),
        *[F.max(on_column & bound_passes(op, value, dtype=dtype)).alias(f"_p{i}") for i, op in enumerate(ops)],
    )
    chosen = F.filter(
        F.array(*[F.when(F.col(f"_p{i}") | ~F.col("_has_column"), F.lit(op)) for i, op in enumerate(ops)]),
        lambda x: x.isNotNull(),
    )
    return per_file.select(F.explode(chosen).alias("op"), "file_name")


def chosen_files(catalog: DataFrame, column_filter: tuple | None = None, dtype: T.DataType | None = None) -> DataFrame:
    """Distinct files of (already partition-filtered) catalog rows that ``column_filter``
    ``(column, op, value)`` cannot rule out; every file when there is no filter."""
    if column_filter is None:
        return catalog.select("file_name").distinct()
    column, op, value = column_filter
    return candidate_files(catalog, column, value, (op,), dtype).select("file_name")


def chosen_row_groups(catalog: DataFrame, column_filter: tuple | None = None, dtype: T.DataType | None = None) -> DataFrame:
    """Per file that ``column_filter`` ``(column, op, value)`` cannot rule out: ``file_name``, its largest recorded
    ``file_size``, the ``row_groups`` that can hold matching rows and the number of ``known_groups``.

    A row group without statistics for the column is never ruled out. Without a filter all are chosen.
    """
    keep = F.lit(True)
    if column_filter is not None:
        column, op, value = column_filter
        on_column = F.col("column_name") == F.lit(column)
        keep = F.max(on_column & bound_passes(op, value, dtype=dtype)) | ~F.max(on_column)
    groups = catalog.groupBy("file_name", "row_group").agg(F.max("file_size").alias("file_size"), keep.alias("keep"))
    files = groups.groupBy("file_name").agg(
        F.max("file_size").alias("file_size"),
        F.sort_array(F.collect_list(F.when(F.col("keep"), F.col("row_group")))).alias("row_groups"),
        F.count("*").alias("known_groups"),
    )
    return files.where(F.size("row_groups") > 0)


def skipping_ratio(catalog: DataFrame, column: str, op: str, value) -> DataFrame:
    """Per region and date: files and row groups present, and those a statistics filter keeps."""
    on_column = F.col("column_name") == F.lit(column)
    passes = on_column & bound_passes(op, value)
    per_file = catalog.groupBy("region", "eod_date", "file_name").agg(
        F.countDistinct("row_group").alias("_rgs"),
        F.countDistinct(F.when(passes, F.col("row_group"))).alias("_rgs_kept"),
        (F.max(passes) | ~F.max(on_column)).alias("_kept"),
    )
    return per_file.groupBy("region", "eod_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_kept"), 1)).alias("files_kept"),
        F.sum("_rgs").alias("row_groups"),
        F.sum("_rgs_kept").alias("row_groups_kept"),
    )


# -- catalog reports ---------------------------------------------------------------------------


def row_groups(catalog: DataFrame, by: tuple[str, ...] = ("table_name", "region", "eod_date")) -> DataFrame:
    """One row per (file, row group) with its row count, whatever the number of columns or
    repeated rows."""
    return catalog.groupBy(*by, "file_name", "row_group").agg(F.max("row_group_rows").alias("row_group_rows"))


def summary(catalog: DataFrame) -> DataFrame:
    """Distinct files and total rows per table, region and date, newest date first."""
    per_file = row_groups(catalog).groupBy("table_name", "region", "eod_date", "file_name").agg(
        F.sum("row_group_rows").alias("rows")
    )
    per_partition = per_file.groupBy("table_name", "region", "eod_date").agg(
        F.count(F.lit(1)).alias("num_files"), F.sum("rows").alias("total_rows")
    )
    return per_partition.orderBy(F.desc_nulls_last("eod_date"), "table_name", "region")


def tracked_dates(catalog: DataFrame, table: str) -> DataFrame:
    """Distinct snapshot dates the catalog holds for one table, ascending."""
    return (
        catalog.where(F.col("table_name") == F.lit(table))
        .select("eod_date")
        .distinct()
        .orderBy(F.asc_nulls_last("eod_date"))
    )


def file_rows(catalog: DataFrame) -> DataFrame:
    """Per catalogued file: table, distinct row groups, rows (once per row group), columns."""
    per_rg = catalog.groupBy("file_name", "row_group").agg(
        F.max("table_name").alias("table_name"), F.max("row_group_rows").alias("rows")
    )
    per_file = per_rg.groupBy("file_name").agg(
        F.max("table_name").alias("table_name"),
        F.count(F.lit(1)).alias("row_groups"),
        F.sum("rows").alias("rows"),
    )
    columns = catalog.select("file_name", "column_name").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("columns")
    )
    return per_file.join(columns, "file_name", "left").select(
        "file_name", "table_name", "row_groups", "rows", F.coalesce("columns", F.lit(0)).alias("columns")
    )


def numeric_order_key(text: Column, physical: Column) -> Column:
    """Sort key of a numeric statistics text: as a double, ties broken by its exact decimal value
    (integers beyond 2^53 stay distinct). NULL when the text is not a number of the column's kind
    (an exact decimal, or for DOUBLE columns any double), so such a bound is never chosen."""
    exact, approx = text.try_cast("decimal(38,10)"), text.try_cast("double")
    readable = exact.isNotNull() | ((physical == F.lit("DOUBLE")) & approx.isNotNull())
    return F.when(readable, F.struct(approx, exact))


def column_bounds(catalog: DataFrame, by: tuple[str, ...] = ("table_name", "column_name")) -> DataFrame:
    """Overall minimum and maximum of each numeric column per ``by`` group (by default per table),
    compared as numbers.

    Numeric columns are those of physical type INT32, INT64 or DOUBLE with no logical type or a
    Decimal one. The chosen bounds keep their original text. ``row_groups_with_stats`` counts the
    distinct row groups that have both bounds.
    """
    numeric = catalog.where(
        (F.col("logical_type").isNull() | F.col("logical_type").startswith("Decimal"))
        & F.col("physical_type").isin("INT32", "INT64", "DOUBLE")
    )
    lo, hi = F.col("statistics_min"), F.col("statistics_max")
    with_both = F.when(lo.isNotNull() & hi.isNotNull(), F.struct("file_name", "row_group"))
    return numeric.groupBy(*by).agg(
        F.min_by(lo, numeric_order_key(lo, F.col("physical_type"))).alias("min_value"),
        F.max_by(hi, numeric_order_key(hi, F.col("physical_type"))).alias("max_value"),
        F.countDistinct(with_both).alias("row_groups_with_stats"),
    )


def repair_grain(catalog: DataFrame) -> DataFrame:
    """One row per (file, row group, column): the most recently updated of its copies.

    Copies updated at the same time are told apart by their other values (largest first, NULL
    lowest), so a rerun keeps the same row. A max-by aggregation rather than a window, so repeated
    copies collapse on the map side.
    """
    others = [c for c in CATALOG_COLUMNS if c not in GRAIN]
    order = F.struct("last_updated", *[c for c in others if c != "last_updated"])
    latest = catalog.groupBy(*GRAIN).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return latest.select(*[F.col(c) if c in GRAIN else F.col(f"_row.{c}").alias(c) for c in CATALOG_COLUMNS])


# -- storage against catalog -------------------------------------------------------------------


def catalog_files(catalog: DataFrame) -> DataFrame:
    """One row per catalogued file: table, region and date of its latest row, and the sizes recorded."""
    latest = F.max(F.struct("last_updated", "table_name", "region", "eod_date"))
    files = catalog.groupBy("file_name").agg(latest.alias("_row"), F.array_sort(F.collect_set("file_size")).alias("catalog_sizes"))
    return files.select("file_name", "_row.table_name", "_row.region", "_row.eod_date", "catalog_sizes")


def file_states(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file in storage or catalog: whether it is stored and catalogued, its listed size,
    its catalog size and whether that size matches.

    ``storage`` has file_name, file_size, table_name, region, eod_date (one row per file).
    """
    s = storage.select(
        "file_name",
        F.col("file_size").alias("listed_size"),
        F.col("table_name").alias("_s_table"),
        F.col("region").alias("_s_region"),
        F.col("eod_date").alias("_s_date"),
    )
    c = catalog_files(catalog).select(
        "file_name",
        "catalog_sizes",
        F.col("table_name").alias("_c_table"),
        F.col("region").alias("_c_region"),
        F.col("eod_date").alias("_c_date"),
    )
    joined = s.join(c, "file_name", "full")
    stored = F.col("listed_size").isNotNull()
    catalogued = F.col("catalog_sizes").isNotNull()
    return joined.select(
        "file_name",
        F.coalesce("_s_table", "_c_table").alias("table_name"),
        F.coalesce("_s_region", "_c_region").alias("region"),
        F.coalesce("_s_date", "_c_date").alias("eod_date"),
        stored.alias("stored"),
        catalogued.alias("catalogued"),
        "listed_size",
        F.array_max("catalog_sizes").alias("catalog_size"),
        F.coalesce(F.array_contains("catalog_sizes", F.col("listed_size")), F.lit(False)).alias("same_size"),
    )


def change_of(states: DataFrame) -> Column:
    """``new`` for a stored file the catalog lacks, ``resized`` for one it knows with another size."""
    return F.when(F.col("stored") & ~F.col("catalogued"), F.lit("new")).when(
        F.col("stored") & ~F.col("same_size"), F.lit("resized")
    )


def changed_files(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored data files the catalog does not know, or knows with another size.

    A rewrite that keeps the size is not seen as a change.
    """
    states = file_states(storage, catalog)
    change = change_of(states)
    return states.where(change.isNotNull()).select(
        "file_name", F.col("listed_size").alias("file_size"), "table_name", "region", "eod_date", change.alias("change")
    )


def refresh_actions(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """What a refresh must do: ``profile`` each new or resized stored file (listed size) and
    ``remove`` each catalogued file no longer stored (catalog size)."""
    states = file_states(storage, catalog)
    action = F.when(change_of(states).isNotNull(), F.lit("profile")).when(
        F.col("catalogued") & ~F.col("stored"), F.lit("remove")
    )
    size = F.when(action == F.lit("profile"), F.col("listed_size")).otherwise(F.col("catalog_size"))
    return states.where(action.isNotNull()).select(
        action.alias("action"), "table_name", "region", "eod_date", "file_name", size.alias("file_size")
    )


def upsert_status(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """File-grain outcome of merging every changed file into the catalog: ``new`` files are added,
    ``replaced`` ones swap their rows, everything else catalogued is ``kept`` (deleted files too)."""
    states = file_states(storage, catalog)
    change = change_of(states)
    status = (
        F.when(change == F.lit("new"), F.lit("new"))
        .when(change == F.lit("resized"), F.lit("replaced"))
        .when(F.col("catalogued"), F.lit("kept"))
    )
    size = F.when(change.isNotNull(), F.col("listed_size")).otherwise(F.col("catalog_size"))
    return states.where(status.isNotNull()).select("table_name", "file_name", size.alias("file_size"), status.alias("status"))


def health(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per table: catalogued files, and how many are resized, deleted or not yet profiled."""
    states = file_states(storage, catalog)
    stored, catalogued = F.col("stored"), F.col("catalogued")
    return states.groupBy("table_name").agg(
        F.count(F.when(catalogued, 1)).alias("files_tracked"),
        F.count(F.when(catalogued & stored & ~F.col("same_size"), 1)).alias("files_resized"),
        F.count(F.when(catalogued & ~stored, 1)).alias("files_deleted"),
        F.count(F.when(stored & ~catalogued, 1)).alias("files_untracked"),
    )


def tracked_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct (table_name, eod_date) the catalog holds."""
    return catalog.select("table_name", "eod_date").distinct()


def missing_dates(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """(table, date) pairs with stored data files and no catalog row, all tables at once."""
    stored = storage.select("table_name", "eod_date").distinct()
    return stored.join(tracked_pairs(catalog), ["table_name", "eod_date"], "left_anti")


def region_coverage(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regions stored for a tracked (table, date) that the catalog lacks, with their file counts."""
    stored = storage.groupBy("table_name", "eod_date", "region").agg(F.count(F.lit(1)).alias("files"))
    tracked = stored.join(tracked_pairs(catalog), ["table_name", "eod_date"], "left_semi")
    known = catalog.select("table_name", "eod_date", "region").distinct()
    return tracked.join(known, ["table_name", "eod_date", "region"], "left_anti")


def untracked_files(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored data files of (table, date) pairs the catalog has never tracked."""
    return storage.join(tracked_pairs(catalog), ["table_name", "eod_date"], "left_anti")


def empty_catalog(spark) -> DataFrame:
    return spark.createDataFrame([], CATALOG_SCHEMA)
