"""A stream of flag changes: what is flagged at report time, and later only the keys whose flags change.

Every key keeps its sums of the two dates as state. Metric rows that load after the report add to them, and
each load time that touches a key gives its sums before and after; the usual flag rules then apply to both, and
only differences go on. A timer reports the keys that no later row touches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import any_null, measure_value
from varlake.operators.variance import with_flags
from varlake.plans.params import ALL_REGIONS, Comparison
from varlake.streaming.jobs import file_stream

GROUP = ("region", *KEYS)
SUMS = [name for m in MEASURES for name in (m.base, m.comp)]
FLAGS = [m.flag for m in MEASURES]
CHANGE = Row(*GROUP, "changed_at", *[f"before_{c}" for c in SUMS], *SUMS)
WAIT = "1 day"
"""How far load times may run behind the latest one seen before the report is made."""
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RunningSums(StatefulProcessor):
    """Emits a key's sums before and after every load time from the report on."""

    def __init__(self, report_time: datetime):
        self.report_time = report_time

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        fields = [T.StructField(c, T.DoubleType()) for c in SUMS] + [T.StructField("reported", T.BooleanType())]
        self.state = handle.getValueState("sums", T.StructType(fields))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = self.state.get()
        sums, reported = (list(state[:-1]), state[-1]) if state else ([0.0] * len(SUMS), False)
        loads = defaultdict(list)
        for row in rows:
            loads[row["loaded_at"]].append([row[c] for c in SUMS])
        for at in sorted(loads):
            late = at > self.report_time
            if late and not reported:
                yield CHANGE(*key, self.report_time, *[0.0] * len(SUMS), *sums)
                reported = True
            before, sums = sums, [a + sum(own) for a, own in zip(sums, zip(*loads[at]))]
            if late:
                yield CHANGE(*key, at, *before, *sums)
        if state is None and not reported:
            self.handle.registerTimer(int(self.report_time.replace(tzinfo=timezone.utc).timestamp() * 1000))
        self.state.update((*sums, reported))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        *sums, reported = self.state.get()
        if not reported:
            yield CHANGE(*key, self.report_time, *[0.0] * len(SUMS), *sums)
            self.state.update((*sums, True))

    def close(self) -> None:
        pass


def flag_changes(stream: DataFrame, report_time: datetime, c: Comparison = ALL_REGIONS) -> DataFrame:
    """The changes in a stream of metric rows that come in order of ``loaded_at`` (a time in UTC without zone).

    ``region``, the key parts, ``changed_at`` and the three flags from then on. Keys with any flag at ``report_time``
    come with that time. Keys with a NULL part are left out.
    """
    rows = stream.where(F.col("eod_date").isin(c.baseline_date, c.compare_date) & ~any_null(KEYS))
    if c.region:
        rows = rows.where(F.col("region") == F.lit(c.region))
    side = lambda m, day: F.coalesce(F.when(F.col("eod_date") == F.lit(day), measure_value(stream, m.column)), F.lit(0.0))
    sides = [x for m in MEASURES for x in (side(m, c.baseline_date).alias(m.base), side(m, c.compare_date).alias(m.comp))]
    instant = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("loaded_at")).cast("timestamp")
    timed = rows.select(*GROUP, "loaded_at", instant.alias("_time"), *sides).withWatermark("_time", WAIT)
    found = T.StructType([*[stream.schema[k] for k in GROUP], T.StructField("changed_at", T.TimestampNTZType()), *[T.StructField(f"{p}{s}", T.DoubleType()) for p in ("before_", "") for s in SUMS]])
    steps = timed.groupBy(*GROUP).transformWithState(RunningSums(report_time), found, "Append", "EventTime")
    after = with_flags(steps, c.pct_threshold, c.thresholds).select(*GROUP, "changed_at", F.struct(*FLAGS).alias("now"), *[F.col(f"before_{s}").alias(s) for s in SUMS])
    both = with_flags(after, c.pct_threshold, c.thresholds).select(*GROUP, "changed_at", "now", F.struct(*FLAGS).alias("before"))
    return both.where("now <> before").select(*GROUP, "changed_at", "now.*")


def start_flag_changes(
    spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint_dir: str, output_dir: str, report_time: datetime,
    c: Comparison = ALL_REGIONS, available_now: bool = True, files_per_trigger: int = 8,
) -> StreamingQuery:
    """Appends flag changes to ``output_dir`` as metric files arrive. Spark's file sink keeps a log of what each batch
    wrote, so a restart repeats and loses no change. State of this kind needs the RocksDB store, which this query
    gets whatever the session uses."""
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    try:
        writer = flag_changes(file_stream(spark, source_dir, schema, files_per_trigger), report_time, c).writeStream.format("parquet")
        writer = writer.outputMode("append").option("checkpointLocation", checkpoint_dir).option("path", output_dir)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
