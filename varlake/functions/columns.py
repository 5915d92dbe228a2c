"""Names shared by every metrics job: workload keys, measures and their output stems.

The metrics table carries three measures per workload key. Their output names change between the
input table and the report (``calc_node_raw_hours`` becomes ``raw_hours`` and so on), so the
mapping lives here once and every operator derives its column names from it.
"""

from __future__ import annotations

from dataclasses import dataclass

KEYS: tuple[str, ...] = ("parameter_group", "instance_name", "model_name")
"""Workload key of a metrics row, compared as exact text."""

PARTITIONS: tuple[str, ...] = ("region", "eod_date")
"""Partition columns of the metrics tree."""


@dataclass(frozen=True)
class Measure:
    """One metrics measure and the names derived from it."""

    column: str
    """Input column of the metrics table."""
    stem: str
    """Stem after ``base_``, ``comp_``, ``delta_`` and ``pct_`` in report columns."""
    short: str
    """Short name used in flags (``raw_var_flag``) and weighted columns (``weighted_pct_raw``)."""
    default_delta: float
    """Absolute change above which the measure is flagged when no threshold is given."""

    @property
    def base(self) -> str:
        return f"base_{self.stem}"

    @property
    def comp(self) -> str:
        return f"comp_{self.stem}"

    @property
    def delta(self) -> str:
        return f"delta_{self.stem}"

    @property
    def pct(self) -> str:
        return f"pct_{self.stem}"

    @property
    def flag(self) -> str:
        return f"{self.short}_var_flag"

    @property
    def weighted(self) -> str:
        return f"weighted_pct_{self.short}"

    @property
    def label(self) -> str:
        return self.short.upper()


# The three measures, their report stems, short names and default delta thresholds (raw 10, cpu 5, sec 10).
RAW = Measure("calc_node_raw_hours", "raw_hours", "raw", 10.0)
CPU = Measure("model_cpu_hours", "model_cpu_hours", "cpu", 5.0)
SEC = Measure("security_count_thousands", "security_thousands", "sec", 10.0)
MEASURES: tuple[Measure, ...] = (RAW, CPU, SEC)

DEFAULT_PCT_THRESHOLD = 0.20
"""Relative change (a fraction) above which a measure is flagged."""

ANY_FLAG = "any_metric_flag"

FLAGGED_COLUMNS: tuple[str, ...] = (
    "region",
    *KEYS,
    *(name for m in MEASURES for name in (m.base, m.comp)),
    *(m.delta for m in MEASURES),
    *(m.pct for m in MEASURES),
    *(m.flag for m in MEASURES),
    ANY_FLAG,
)
"""The 20 columns of a flagged-variance table, in report order."""

METRICS_COLUMNS: tuple[str, ...] = (
    "region",
    "eod_date",
    *KEYS,
    *(m.column for m in MEASURES),
    "source_file",
    "loaded_at",
)
"""Columns of a loaded metrics table with its path partitions attached."""


def delta_thresholds(thresholds: dict[str, float | None] | None = None) -> dict[str, float]:
    """Complete a possibly partial ``{"raw": .., "cpu": .., "sec": ..}`` dict with the defaults."""
    given = thresholds or {}
    out = {}
    for m in MEASURES:
        value = given.get(m.short)
        out[m.short] = m.default_delta if value is None else float(value)
    unknown = set(given) - {m.short for m in MEASURES}
    if unknown:
        raise ValueError(f"unknown delta threshold names: {sorted(unknown)}")
    return out
