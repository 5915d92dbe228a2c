"""Scheduled variance and comparison jobs over the ``batch_metrics`` table of a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame; parameters come from :mod:`varlake.plans.params`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varlake.functions.columns import KEYS, MEASURES, RAW, SEC
from varlake.functions.expr import any_null
from varlake.operators import compare, variance
from varlake.operators.drivers import change_drivers
from varlake.operators.pairing import SIDE, filter_snapshot, key_sums, pair_snapshots, snapshot_pairs, snapshot_sums
from varlake.plans.params import (
    ALL_REGIONS,
    AS_OF_CUTOFF,
    DAILY,
    MONTHLY_GROUPS,
    SNAPSHOT_DATE,
    SWEEP_THRESHOLDS,
    Comparison,
)
from varlake.sources.tables import read_table, written_side


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_metrics")


def comparison_pairs(metrics: DataFrame, c: Comparison = DAILY) -> DataFrame:
    return snapshot_pairs(metrics, c.baseline_date, c.compare_date, c.region)


def comparison_flags(metrics: DataFrame, c: Comparison = DAILY) -> DataFrame:
    return variance.with_flags(comparison_pairs(metrics, c), c.pct_threshold, c.thresholds)


def comparison_flagged(metrics: DataFrame, c: Comparison = DAILY) -> DataFrame:
    return variance.flagged_table(comparison_flags(metrics, c))


# -- pairing and per-key variance --------------------------------------------------------------


def join_snapshots_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and compare sums of every key of the daily comparison, one-sided keys included."""
    pairs = comparison_pairs(metrics_table(spark, data_dir))
    return pairs.select("region", *KEYS, *(c for m in MEASURES for c in (m.base, m.comp)))


def variance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare minus baseline per measure for every paired key of the daily comparison."""
    pairs = variance.with_deltas(comparison_pairs(metrics_table(spark, data_dir)))
    return pairs.select("region", *KEYS, *(m.delta for m in MEASURES))


def variance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change as a fraction of the signed baseline per measure, NULL for a zero baseline."""
    pairs = variance.with_ratios(comparison_pairs(metrics_table(spark, data_dir)))
    return pairs.select("region", *KEYS, *(F.col(variance.RATIO_PREFIX + m.stem).alias(m.pct) for m in MEASURES))


def variance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paired key, each measure's flag and the any-measure flag, unflagged keys included."""
    flags = comparison_flags(metrics_table(spark, data_dir))
    return flags.select("region", *KEYS, *(m.flag for m in MEASURES), "any_metric_flag")


def variance_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the daily comparison whose measures moved more than the thresholds."""
    return comparison_flagged(metrics_table(spark, data_dir))


def variance_report_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged keys of every region at once, keys paired only within their region."""
    return comparison_flagged(metrics_table(spark, data_dir), ALL_REGIONS)


def variance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily comparison as it stood at a load-time cutoff: later-loaded rows are ignored."""
    metrics = metrics_table(spark, data_dir).where(F.col("loaded_at") <= F.lit(str(AS_OF_CUTOFF)).cast("timestamp_ntz"))
    return comparison_flagged(metrics)


# -- roll-ups of the flagged set ---------------------------------------------------------------


def variance_group_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted percentage change of each group's flagged keys and their absolute total."""
    return variance.group_scores(comparison_flagged(metrics_table(spark, data_dir)))


def agg_weighted_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, flagged rows' summed raw-hours change as a percentage of their summed baseline."""
    return variance.raw_weighted_pct(comparison_flagged(metrics_table(spark, data_dir)))


def top_groups_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five groups whose flagged keys moved most, ranked."""
    flagged = comparison_flagged(metrics_table(spark, data_dir))
    return variance.top_groups(variance.group_scores(flagged), DAILY.top_k)


def agg_model_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, absolute mean CPU percent and absolute summed CPU-hour change of flagged keys."""
    return variance.model_cpu(comparison_flagged(metrics_table(spark, data_dir)))


def top_models_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five models with the largest absolute mean CPU percent change, ranked."""
    return variance.top_models(variance.model_cpu(comparison_flagged(metrics_table(spark, data_dir))), DAILY.top_k)


def report_signed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed weighted change, direction and threshold band per top group and measure."""
    flagged = comparison_flagged(metrics_table(spark, data_dir))
    top = variance.top_groups(variance.group_scores(flagged), DAILY.top_k)
    return variance.signed_series(top, DAILY.pct_threshold)


def report_stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute weighted change and stack offset per top group and measure."""
    flagged = comparison_flagged(metrics_table(spark, data_dir))
    return variance.stacked_series(variance.top_groups(variance.group_scores(flagged), DAILY.top_k))


# -- summaries over many keys, regions or dates ------------------------------------------------


def variance_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: paired, flagged, per-measure flagged, new and vanished keys."""
    flags = comparison_flags(metrics_table(spark, data_dir), ALL_REGIONS)
    return flags.groupBy("region").agg(
        F.count(F.lit(1)).alias("keys_paired"),
        F.count(F.when(F.col("any_metric_flag"), 1)).alias("keys_flagged"),
        *[F.count(F.when(F.col(m.flag), 1)).alias(f"{m.short}_flags") for m in MEASURES],
        F.count(F.when(F.col("baseline_rows") == 0, 1)).alias("new_keys"),
        F.count(F.when(F.col("compare_rows") == 0, 1)).alias("vanished_keys"),
    )


def variance_owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged keys of the standard comparison routed to the teams that own their parameter groups.

    One row per business line and owning team: flagged keys, distinct groups, keys flagged per
    measure and the summed change of each measure. Groups are matched by exact text; a flagged key
    whose group is not in the catalogue (a case or white-space variant, or NULL) lands in the row
    with NULL business line and team, so every flagged key is counted once.
    """
    flagged = comparison_flagged(metrics_table(spark, data_dir))
    owners = read_table(spark, data_dir, "parameter_groups").select("parameter_group", "business_line", "owner_team")
    routed = flagged.join(owners, "parameter_group", "left")
    return routed.groupBy("business_line", "owner_team").agg(
        F.count(F.lit(1)).alias("flagged_keys"),
        F.countDistinct("parameter_group").alias("groups"),
        *[F.count(F.when(F.col(m.flag), 1)).alias(f"{m.short}_flags") for m in MEASURES],
        *[F.sum(m.delta).alias(m.delta) for m in MEASURES],
    )


def variance_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys flagged at each candidate ratio threshold, and how many by ratio alone."""
    pairs = comparison_pairs(metrics_table(spark, data_dir))
    changes = variance.with_ratios(variance.with_deltas(pairs))
    return variance.threshold_sweep(variance.with_delta_flags(changes, DAILY.thresholds), SWEEP_THRESHOLDS)


def consecutive_dates(metrics: DataFrame) -> DataFrame:
    """Each region's stored dates with the previous and next stored date and the date's 1-based
    position in the region; one row per region and date, so small next to the metrics."""
    dates = metrics.select("region", "eod_date").distinct()
    order = Window.partitionBy("region").orderBy("eod_date")
    return dates.select(
        "region",
        "eod_date",
        F.lag("eod_date").over(order).alias("_prev"),
        F.lead("eod_date").over(order).alias("_next"),
        F.row_number().over(order).alias("_position"),
    )


def daily_flags(metrics: DataFrame, c: Comparison = DAILY) -> DataFrame:
    """Flags of every paired key in every comparison of a region's stored date with its previous
    stored date, with ``baseline_date``, ``compare_date`` and ``_position`` (the compare date's
    position among the region's dates).

    Every date belongs to two comparisons: the compare side of its own and the baseline side of the
    next date's. Rows are summed once per date and key, and the sums take part in both.
    """
    rows = key_sums(metrics).join(written_side(consecutive_dates(metrics), "region-dates"), ["region", "eod_date"])
    as_compare = F.when(
        F.col("_prev").isNotNull(),
        F.struct(
            F.col("_prev").alias("baseline_date"),
            F.col("eod_date").alias("compare_date"),
            F.col("_position"),
            F.lit("compare").alias(SIDE),
        ),
    )
    as_baseline = F.when(
        F.col("_next").isNotNull(),
        F.struct(
            F.col("eod_date").alias("baseline_date"),
            F.col("_next").alias("compare_date"),
            (F.col("_position") + 1).alias("_position"),
            F.lit("baseline").alias(SIDE),
        ),
    )
    tagged = rows.select(
        "region", *KEYS, *(m.column for m in MEASURES), F.inline(F.filter(F.array(as_compare, as_baseline), lambda s: s.isNotNull()))
    )
    pairs = pair_snapshots(tagged, by=("baseline_date", "compare_date", "_position"))
    return variance.with_flags(pairs, c.pct_threshold, c.thresholds)


def variance_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region and stored date after its first: paired and flagged keys against the
    region's previous stored date."""
    flags = daily_flags(metrics_table(spark, data_dir))
    counts = variance.flag_counts(flags, ("region", "baseline_date", "compare_date"))
    return counts.select("region", "baseline_date", "compare_date", "keys_paired", "keys_flagged", "raw_flags", "cpu_flags", "sec_flags")


def variance_flag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive daily comparisons in which a workload key stayed flagged.

    One row per region, key and maximal run: the run's first baseline date, its last compare
    date, how many comparisons it spans and how many of them flagged each measure. A key that moves
    every day shows as one long run, a one-day blip as a run of one. Keys with a NULL part never
    pair, so they have no runs.
    """
    flagged = daily_flags(metrics_table(spark, data_dir)).where(F.col(variance.ANY_FLAG) & ~any_null(KEYS))
    return variance.flag_streaks(flagged, ("region", *KEYS), "_position")


# -- report requests ---------------------------------------------------------------------------


def request_sides(requests: DataFrame) -> DataFrame:
    """Each request twice: its baseline and its compare date, with the request's region."""
    sides = F.array(
        F.struct(F.lit("baseline").alias(SIDE), F.col("baseline_date").alias("_side_date")),
        F.struct(F.lit("compare").alias(SIDE), F.col("compare_date").alias("_side_date")),
    )
    return requests.select("request_id", F.col("region").alias("_request_region"), F.col("requested_at").alias("_requested_at"), F.inline(sides))


def rows_of_requests(metrics: DataFrame, requests: DataFrame, as_requested: bool = False) -> DataFrame:
    """Metric rows selected by each request side: the side's date, and the request's region
    unless that is NULL or empty (all regions).

    Requests join on the date. While they are small Spark broadcasts them and, over a date-partitioned
    metrics tree, reads only the requested snapshots. ``as_requested`` leaves out rows loaded after
    the request was made.
    """
    sides = request_sides(requests)
    region = F.col("_request_region")
    cond = (metrics["eod_date"] == sides["_side_date"]) & (
        region.isNull() | (region == F.lit("")) | (metrics["region"] == region)
    )
    if as_requested:
        cond = cond & (metrics["loaded_at"] <= sides["_requested_at"])
    return metrics.join(sides, cond).drop("_side_date", "_request_region", "_requested_at")


def join_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request attached to the metric rows it selects, tagged baseline or compare."""
    metrics = metrics_table(spark, data_dir)
    requests = read_table(spark, data_dir, "run_requests")
    rows = rows_of_requests(metrics, requests)
    return rows.select("request_id", SIDE, "region", "eod_date", *KEYS, *(m.column for m in MEASURES))


def requests_flagged(metrics: DataFrame, requests: DataFrame, as_requested: bool = False) -> DataFrame:
    """Flagged keys of every request, each with its own region, dates and thresholds.

    Requested snapshots are summed once, however many requests name them. With ``as_requested`` each
    request sees other rows, so it adds up its own.
    """
    if not as_requested:
        dates = request_sides(requests).select(F.col("_side_date").alias("eod_date"))
        metrics = key_sums(metrics.join(dates, "eod_date", "left_semi"))
    pairs = pair_snapshots(rows_of_requests(metrics, requests, as_requested), by=("request_id",))
    limits = requests.select(
        "request_id",
        F.col("pct_threshold").alias("_pct"),
        *[F.coalesce(F.col(f"{m.short}_delta_threshold"), F.lit(m.default_delta)).alias(f"_t_{m.short}") for m in MEASURES],
    )
    pairs = pairs.join(limits, "request_id")
    flags = variance.with_flags(pairs, F.col("_pct"), {m.short: F.col(f"_t_{m.short}") for m in MEASURES})
    return variance.flagged_table(flags, extra=("request_id",))


def variance_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs every stored report request at once and writes each request's flagged keys under its
    own ``request_id=<id>`` folder (in a fresh folder of the shared checkpoint folder); returns the
    written rows, tagged by request."""
    from varlake.sources.scratch import scratch_path

    flagged = requests_flagged(metrics_table(spark, data_dir), read_table(spark, data_dir, "run_requests"))
    out_dir = scratch_path(spark, "request-results")
    write_request_results(flagged, out_dir)
    return read_request_results(spark, out_dir, flagged.schema)


def request_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings that late rows changed: keys each stored request flags now but didn't when it was made
    (``added``), or the other way round (``dropped``)."""
    metrics, requests = metrics_table(spark, data_dir), read_table(spark, data_dir, "run_requests")
    key = ("request_id", "region", *KEYS)
    now = requests_flagged(metrics, requests).select(*key, F.lit(True).alias("_now"))
    then = requests_flagged(metrics, requests, as_requested=True).select(*key, F.lit(False).alias("_now"))
    seen = now.union(then).groupBy(*key).agg(F.bool_or("_now").alias("_now"), F.bool_and("_now").alias("_only_now"))
    changed = seen.where(F.col("_now") == F.col("_only_now"))
    return changed.select(*key, F.when(F.col("_now"), "added").otherwise("dropped").alias("change"))


def request_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request's own ``top_k`` parameter groups by total weighted change of their
    flagged keys, ranked within the request."""
    requests = read_table(spark, data_dir, "run_requests")
    flagged = requests_flagged(metrics_table(spark, data_dir), requests)
    scores = variance.group_scores(flagged, by=("request_id",))
    scores = scores.join(requests.select("request_id", "top_k"), "request_id")
    top = variance.top_groups_per(scores, ("request_id",), F.col("top_k"))
    return top.select(
        "request_id", "parameter_group", *(m.weighted for m in MEASURES), "total_weighted_abs", "rank"
    )


def request_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request's own ``top_k`` models by absolute mean CPU percent change of their
    flagged keys, ranked within the request."""
    requests = read_table(spark, data_dir, "run_requests")
    flagged = requests_flagged(metrics_table(spark, data_dir), requests)
    models = variance.model_cpu(flagged, by=("request_id",))
    models = models.join(requests.select("request_id", "top_k"), "request_id")
    top = variance.top_models_per(models, ("request_id",), F.col("top_k"))
    return top.select("request_id", "model_name", "pct_model_cpu_hours", "delta_model_cpu_hours", "rank")


def write_request_results(flagged: DataFrame, out_dir: str) -> None:
    """Writes one result set per request under ``request_id=<id>`` of ``out_dir``, replacing
    earlier results of the same requests."""
    from varlake.sources.sinks import write_partitioned

    write_partitioned(flagged, out_dir, ("request_id",), dynamic=True)


def read_request_results(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Request results written by :func:`write_request_results`, in their original column order."""
    return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())


# -- snapshot sums, filters and the group comparison -------------------------------------------


def agg_snapshot_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the three measures and row counts per region, date and workload key."""
    return snapshot_sums(metrics_table(spark, data_dir), count_rows=True)


def agg_snapshot_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hours and security count summed per region, date and parameter group."""
    return snapshot_sums(metrics_table(spark, data_dir), keys=("parameter_group",), measures=(RAW, SEC))


def filter_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of one snapshot date in one region, unchanged."""
    return filter_snapshot(metrics_table(spark, data_dir), SNAPSHOT_DATE, DAILY.region)


def filter_group_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows whose parameter group is on the standard watch list, unchanged."""
    metrics = metrics_table(spark, data_dir)
    groups = compare.watchlist_groups(read_table(spark, data_dir, "parameter_groups"), MONTHLY_GROUPS.watchlist)
    return metrics.join(groups, "parameter_group", "left_semi").select(*metrics.columns)


def two_date_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side raw hours and security counts of the watch-listed groups on two dates,
    sorted by group."""
    g = MONTHLY_GROUPS
    groups = compare.watchlist_groups(read_table(spark, data_dir, "parameter_groups"), g.watchlist)
    metrics = metrics_table(spark, data_dir).join(groups, "parameter_group", "left_semi")
    paired = compare.paired_group_sums(metrics, g.baseline_date, g.compare_date, g.region)
    return compare.side_by_side(paired).orderBy(F.asc_nulls_last("parameter_group"))


def compare_groups(metrics: DataFrame, region: str | None, baseline_date, compare_date, groups: list[str]) -> DataFrame:
    """The group comparison for a region (None: all, each on its own), two dates and a list of groups."""
    listed = metrics.where(F.col("parameter_group").isin(*groups))
    return compare.side_by_side(compare.paired_group_sums(listed, baseline_date, compare_date, region, by=("region",)), by=("region",))


def two_date_compare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group comparison for every stored request's region and dates, and the groups of every watch list.

    Metrics are summed once per region, date and group; requests then join the sums."""
    lists = read_table(spark, data_dir, "parameter_groups").where("watchlist IS NOT NULL").select("parameter_group", "watchlist")
    listed = metrics_table(spark, data_dir).join(lists, "parameter_group", "left_semi")
    sums = written_side(snapshot_sums(listed, keys=("parameter_group",), measures=(RAW, SEC)), "group-sums")
    sides = request_sides(read_table(spark, data_dir, "run_requests"))
    anywhere = F.coalesce("_request_region", F.lit("")) == ""
    chosen = sides.join(sums, (F.col("_side_date") == F.col("eod_date")) & (anywhere | (F.col("_request_region") == F.col("region"))))
    on = ("request_id", "region", "parameter_group")

    def side(name: str) -> DataFrame:
        values = [F.col(m.stem).alias(f"{name}_{stem}") for m, stem in compare.COMPARED]
        return chosen.where(F.col(SIDE) == F.lit(name)).select(*on, *values)

    paired = side("baseline").join(side("compare"), list(on)).join(lists, "parameter_group")
    compared = compare.side_by_side(paired, by=("request_id", "region", "watchlist"))
    return compared


def two_date_compare_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group comparison for every group of every region, without a watch list."""
    g = MONTHLY_GROUPS
    paired = compare.paired_group_sums(metrics_table(spark, data_dir), g.baseline_date, g.compare_date, None, by=("region",))
    return compare.side_by_side(paired, by=("region",))


def join_snapshots_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-group sums of the two comparison dates in one region, groups on both dates only."""
    g = MONTHLY_GROUPS
    paired = compare.paired_group_sums(metrics_table(spark, data_dir), g.baseline_date, g.compare_date, g.region)
    return paired.select("parameter_group", "baseline_raw_hours", "compare_raw_hours", "baseline_sec", "compare_sec")


def compare_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of raw hours and security count per group present on both dates."""
    compared = compare.side_by_side(
        compare.paired_group_sums(metrics_table(spark, data_dir), MONTHLY_GROUPS.baseline_date, MONTHLY_GROUPS.compare_date, MONTHLY_GROUPS.region)
    )
    return compared.select("parameter_group", "pct_change_raw_hours", "pct_change_sec")


def variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest groups, instances, models or combinations that explain each region's change in raw hours."""
    return change_drivers(metrics_table(spark, data_dir), DAILY.baseline_date, DAILY.compare_date)
