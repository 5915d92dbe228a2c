"""Parameters of the scheduled jobs: the standard comparisons, catalog and lake settings.

Each job function in :mod:`varlake.plans` takes ``(spark, data_dir)`` and runs with these values;
the operators underneath take every value as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class Comparison:
    """One variance comparison: region (``None`` for all), two snapshot dates and thresholds."""

    region: str | None = "nam"
    baseline_date: date = date(2025, 10, 1)
    compare_date: date = date(2025, 10, 8)
    pct_threshold: float = 0.20
    thresholds: dict = field(default_factory=lambda: {"raw": 10.0, "cpu": 5.0, "sec": 10.0})
    top_k: int = 5


DAILY = Comparison()
"""The standard daily report: ``nam``, 2025-10-01 against 2025-10-08, 20% and 10 / 5 / 10."""

ALL_REGIONS = Comparison(region=None)

AS_OF_CUTOFF = datetime(2025, 10, 9, 6, 0, 0)
"""Load-time cutoff at which the daily report is reproduced."""

CAPACITY_DAYS = (7, 30)
"""Lengths of the windows that capacity is planned by."""

SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.5, 1.0, 1.5)
"""Ratio thresholds tried when tuning the report."""


@dataclass(frozen=True)
class GroupComparison:
    """The side-by-side group comparison: region, two dates and the watch list of groups."""

    region: str | None = "nam"
    baseline_date: date = date(2025, 9, 11)
    compare_date: date = date(2025, 10, 14)
    watchlist: str = "daily_core"


MONTHLY_GROUPS = GroupComparison()

SNAPSHOT_DATE = date(2025, 10, 8)
"""Snapshot used by the single-snapshot filter job."""


@dataclass(frozen=True)
class LakeSettings:
    """Where the lake lives and which listing run describes its current state."""

    root: str = "s3://calc-lake-prod-7f3a/warehouse/"
    current_run: int = 4


LAKE = LakeSettings()


@dataclass(frozen=True)
class IndexedQuery:
    """The standard catalog-pruned query over ``trade_positions``."""

    table: str = "trade_positions"
    region: str | None = "emea"
    date_range: tuple[date, date] = (date(2025, 10, 6), date(2025, 10, 8))
    column: str = "sales_amount"
    op: str = ">"
    value: str = "5000"


LAKE_QUERY = IndexedQuery()
DAILY_QUERY = IndexedQuery(date_range=(date(2025, 10, 24), date(2025, 10, 26)), value="1000")
"""What the daily round asks once the catalog is synced."""
LOOKED_UP_ACCOUNTS = ["ACC-0000017", "ACC-0000023"]
AUDITED_COLUMNS = ["account_code", "instrument", "sales_amount", "quantity", "record_id", "booked_at"]
REFRESH_DATE = date(2025, 10, 8)
TRACKED_TABLE = "trade_positions"
ROW_PREDICATE = "sales_amount > 1000 AND quantity < 0"
