"""Values that stray from their own key's history, with limits learned per key."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.functions.columns import KEYS, MEASURES
from varlake.functions.expr import TIE_MARGIN, any_null
from varlake.operators.pairing import snapshot_sums

ENOUGH_HISTORY = 7
"""Earlier values from which on a key's own spread sets its limit."""
SPREADS = 5.0


def unusual_values(metrics: DataFrame) -> DataFrame:
    """Daily sums that lie further from the median of the key's earlier ones than ``allowed``.

    With ``ENOUGH_HISTORY`` earlier values, five times their median distance from their own median is allowed;
    with fewer, the measure's standard threshold. A key's first value is never unusual, and dates without
    a value say nothing. Later dates never change what was found before.

    A key's values, one per date, come together in a row. Medians of growing histories have no quick form in SQL,
    so NumPy works them out for thousands of keys at a time.
    """
    sums = snapshot_sums(metrics.where(~any_null(KEYS)))
    stems, tags = [m.stem for m in MEASURES], ["region", *KEYS, "measure"]
    together = sums.groupBy("region", *KEYS).agg(F.sort_array(F.collect_list(F.struct("eod_date", *stems))).alias("_days"))

    def days_of(stem: str) -> Column:
        values = F.transform("_days", lambda d: F.struct(d["eod_date"].alias("eod_date"), d[stem].alias("value")))
        return F.filter(values, lambda d: d["value"].isNotNull())

    # measures part only here, so a key's texts are shuffled once for all of them
    named = [F.struct(F.lit(m.stem).alias("measure"), F.lit(m.default_delta).alias("standard"), days_of(m.stem).alias("days")) for m in MEASURES]
    series = together.select("region", *KEYS, F.inline(F.array(*named))).where(F.size("days") > 1)
    series = series.select(*tags, "standard", F.col("days.eod_date").alias("dates"), F.col("days.value").alias("values"))
    found = T.StructType([*[series.schema[c] for c in tags], sums.schema["eod_date"], *[T.StructField(c, T.DoubleType()) for c in ("value", "usual", "allowed")], T.StructField("history", T.LongType())])
    return series.mapInArrow(_strays(found.names), found).select("region", "eod_date", *KEYS, "measure", "value", "usual", "allowed", "history")


def _strays(names: list[str]):
    enough, spreads, margin = ENOUGH_HISTORY, SPREADS, TIE_MARGIN

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            standard, dates, values = (batch.column(c) for c in ("standard", "dates", "values"))
            lengths, flat, standard = values.value_lengths().to_numpy(), values.flatten().to_numpy(), standard.to_numpy()
            order = np.argsort(-lengths, kind="stable")  # long series first, so those that go on are always at the top
            starts = (np.cumsum(lengths) - lengths)[order]
            table = np.zeros((len(lengths), lengths.max(initial=0)))
            for day in range(table.shape[1]):
                on = np.count_nonzero(lengths > day)
                table[:on, day] = flat[starts[:on] + day]
            for day in range(1, table.shape[1]):
                on = np.count_nonzero(lengths > day)
                earlier, value = table[:on, :day], table[:on, day]
                usual = np.median(earlier, axis=1)
                allowed = spreads * np.median(np.abs(earlier - usual[:, None]), axis=1) if day >= enough else standard[order[:on]]
                stray = np.flatnonzero(np.abs(value - usual) > allowed + np.abs(value) * margin)
                rows = pa.array(order[stray])
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(k).take(rows) for k in range(5)], dates.flatten().take(pa.array(starts[stray] + day)),
                    *map(pa.array, (value[stray], usual[stray], allowed[stray], np.full(len(stray), day)))], names=names)

    return run
