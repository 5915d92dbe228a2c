"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_KEYS = 1_000
"""Keys that can be busy at most: each holds more than this part of all rows."""


def look_up(rows: DataFrame, table: DataFrame, key: str, uses: str, total: int, busy_keys: int = BUSY_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key`` and, in ``uses``, says how
    many rows look it up.

    Keys used by more than ``total / busy_keys`` rows would each fill a task of their own. There are at
    most ``busy_keys`` of them, so they are broadcast and their rows stay where they are.
    """
    busy = F.col(uses) * busy_keys > total
    often = F.broadcast(table.where(busy).drop(uses))
    return rows.join(often, key).unionByName(rows.join(F.broadcast(often.select(key)), key, "left_anti").join(table.where(~busy).drop(uses), key))
