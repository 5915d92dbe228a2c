"""Checks on loaded metric rows and on stored report requests.

Metric rows are checked for missing key parts, NaN measures and exact repeats. They are read once and
grouped on every column, with partial counts on the map side, so a row repeated many times never lands
whole in one task. All findings come from the distinct rows, written once to the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import any_null
from varlake.sources.tables import written_side

NULL_KEY = "null_key"
NAN_MEASURE = "nan_measure"
EXACT_REPEAT = "exact_repeat"


@dataclass
class MetricsCheck:
    """Outcome of :func:`check_metrics`."""

    clean: DataFrame
    """Rows that pass, each distinct row once, columns unchanged."""
    quarantine: DataFrame
    """Distinct failing rows with ``reasons`` and ``copies`` (how many input rows each stands for)."""
    counts: DataFrame
    """Per region, date and reason: the number of input rows with that problem."""


def _nan_measure(df: DataFrame) -> F.Column:
    tests = []
    for m in MEASURES:
        if isinstance(df.schema[m.column].dataType, (T.DoubleType, T.FloatType)):
            tests.append(F.coalesce(F.isnan(m.column), F.lit(False)))
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def check_metrics(metrics: DataFrame) -> MetricsCheck:
    """Sorts metric rows into clean rows and quarantined rows with their reasons.

    ``null_key``: a key part is NULL. ``nan_measure``: a measure is NaN (NULL alone is fine).
    ``exact_repeat``: the row equals an earlier row in every column; every copy after the first
    counts. A row may have several reasons. The metrics are read here, once.
    """
    columns = metrics.columns
    distinct = written_side(metrics.groupBy(*columns).agg(F.count("*").alias("_copies")), "distinct-metrics")
    null_key, nan = any_null(KEYS), _nan_measure(metrics)
    repeated = F.col("_copies") > 1
    reasons = F.filter(
        F.array(
            F.when(null_key, F.lit(NULL_KEY)),
            F.when(nan, F.lit(NAN_MEASURE)),
            F.when(repeated, F.lit(EXACT_REPEAT)),
        ),
        lambda r: r.isNotNull(),
    )
    checked = distinct.withColumns({"reasons": reasons, "_bad": null_key | nan})
    clean = checked.where(~F.col("_bad")).select(*columns)
    quarantined_copies = F.when(F.col("_bad"), F.col("_copies")).otherwise(F.col("_copies") - 1)
    quarantine = checked.where(F.size("reasons") > 0).select(*columns, "reasons", quarantined_copies.alias("copies"))
    per_reason = checked.select(
        "region",
        "eod_date",
        F.inline(
            F.array(
                F.struct(F.lit(NULL_KEY).alias("reason"), F.when(null_key, F.col("_copies")).alias("rows")),
                F.struct(F.lit(NAN_MEASURE).alias("reason"), F.when(nan, F.col("_copies")).alias("rows")),
                F.struct(F.lit(EXACT_REPEAT).alias("reason"), F.when(repeated, F.col("_copies") - 1).alias("rows")),
            )
        ),
    )
    counts = (
        per_reason.where(F.col("rows").isNotNull())
        .groupBy("region", "eod_date", "reason")
        .agg(F.sum("rows").alias("rows"))
    )
    return MetricsCheck(clean, quarantine, counts)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """The per region, date and reason counts of :class:`MetricsCheck`, from its quarantine alone.

    A quarantined row stands for ``copies`` input rows: all of its copies when it has a NULL key
    part or a NaN measure, every copy after the first otherwise. Reading the (usually small) written
    quarantine avoids storing or regrouping the whole input.
    """

    def has(reason: str) -> F.Column:
        return F.array_contains("reasons", reason)

    bad = has(NULL_KEY) | has(NAN_MEASURE)
    per_reason = quarantine.select(
        "region",
        "eod_date",
        F.inline(
            F.array(
                F.struct(F.lit(NULL_KEY).alias("reason"), F.when(has(NULL_KEY), F.col("copies")).alias("rows")),
                F.struct(F.lit(NAN_MEASURE).alias("reason"), F.when(has(NAN_MEASURE), F.col("copies")).alias("rows")),
                F.struct(
                    F.lit(EXACT_REPEAT).alias("reason"),
                    F.when(has(EXACT_REPEAT), F.when(bad, F.col("copies") - 1).otherwise(F.col("copies"))).alias("rows"),
                ),
            )
        ),
    )
    return (
        per_reason.where(F.col("rows").isNotNull())
        .groupBy("region", "eod_date", "reason")
        .agg(F.sum("rows").alias("rows"))
    )


def write_check(check: MetricsCheck, quarantine_path: str, clean_path: str | None = None) -> None:
    """Writes the quarantined rows with their reasons and, if given, the clean rows as a table
    partitioned by region and date."""
    from varlake.sources.sinks import write_partitioned

    check.quarantine.write.mode("overwrite").parquet(quarantine_path)
    if clean_path:
        write_partitioned(check.clean, clean_path, ("region", "eod_date"))


def late_rows(metrics: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per region and date: rows, rows loaded at or after ``eod_date + grace_days`` 00:00, and the
    last load time."""
    cutoff = F.date_add("eod_date", grace_days).cast("timestamp_ntz")
    late = F.col("loaded_at").cast("timestamp_ntz") >= cutoff
    return metrics.groupBy("region", "eod_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


# -- report requests ---------------------------------------------------------------------------

SAME_DATE = "same_date"
COMPARE_BEFORE_BASELINE = "compare_before_baseline"
UNKNOWN_REGION = "unknown_region"
NO_BASELINE_DATA = "no_baseline_data"
NO_COMPARE_DATA = "no_compare_data"
BAD_THRESHOLD = "bad_threshold"
BAD_TOP_K = "bad_top_k"


def _bad_number(c: F.Column) -> F.Column:
    return c.isNotNull() & (F.isnan(c) | (c < 0))


def request_findings(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per (request_id, finding) for each problem a stored report request has.

    A request's region means all regions when NULL or empty. Data presence is checked against the
    distinct (region, date) pairs of the metrics, a table of regions x dates.
    """
    present = written_side(metrics.select("region", "eod_date").distinct(), "region-dates")
    req_region = F.col("region")
    named = req_region.isNotNull() & (req_region != F.lit(""))
    r = requests.select("request_id", "region", "baseline_date", "compare_date")

    def has_rows(date_col: str) -> DataFrame:
        p = present.select(F.col("region").alias("_p_region"), F.col("eod_date").alias("_p_date"))
        cond = (F.col("_p_date") == F.col(date_col)) & (~named | (F.col("_p_region") == req_region))
        return r.join(p, cond, "left_semi").select("request_id", F.lit(True).alias(f"_has_{date_col}"))

    def known_region() -> DataFrame:
        regions = present.select(F.col("region").alias("_p_region")).distinct()
        return r.join(regions, F.col("_p_region") == req_region, "left_semi").select(
            "request_id", F.lit(True).alias("_known")
        )

    flags = (
        requests.join(has_rows("baseline_date"), "request_id", "left")
        .join(has_rows("compare_date"), "request_id", "left")
        .join(known_region(), "request_id", "left")
    )
    bad_threshold = _bad_number(F.col("pct_threshold")) | _bad_number(F.col("raw_delta_threshold"))
    bad_threshold = bad_threshold | _bad_number(F.col("cpu_delta_threshold")) | _bad_number(F.col("sec_delta_threshold"))
    findings = F.array(
        F.when(F.col("baseline_date") == F.col("compare_date"), F.lit(SAME_DATE)),
        F.when(F.col("compare_date") < F.col("baseline_date"), F.lit(COMPARE_BEFORE_BASELINE)),
        F.when(named & F.col("_known").isNull(), F.lit(UNKNOWN_REGION)),
        F.when(F.col("_has_baseline_date").isNull(), F.lit(NO_BASELINE_DATA)),
        F.when(F.col("_has_compare_date").isNull(), F.lit(NO_COMPARE_DATA)),
        F.when(bad_threshold, F.lit(BAD_THRESHOLD)),
        F.when(F.col("top_k").isNull() | (F.col("top_k") < 1), F.lit(BAD_TOP_K)),
    )
    return flags.select("request_id", F.explode(F.filter(findings, lambda x: x.isNotNull())).alias("finding"))


def runnable_requests(requests: DataFrame, findings: DataFrame) -> DataFrame:
    """Requests without any finding, kept apart from those that need attention."""
    return requests.join(findings.select("request_id").distinct(), "request_id", "left_anti")
