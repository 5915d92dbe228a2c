"""What the variance and comparison jobs should return, worked out key by key in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime

import duckdb

OLD, NEW = date(2025, 10, 1), date(2025, 10, 8)
LIMITS = (10.0, 5.0, 10.0)
MEASURES = ("RAW", "CPU", "SEC")
NOTHING = (0.0, 0.0, 0.0)


def exceeds(value, limit) -> bool:
    """Beyond the limit by more than the rounding of sums."""
    return value is not None and abs(value) - limit > 1e-12 * abs(limit)


@dataclass
class Move:
    """One workload key on two dates: the three sums of each, and whether it has rows there."""

    key: tuple
    old: tuple = NOTHING
    new: tuple = NOTHING
    was: bool = False
    is_now: bool = False

    @property
    def change(self) -> list:
        return [n - o for o, n in zip(self.old, self.new)]

    @property
    def ratio(self) -> list:
        return [c / o if o else None for c, o in zip(self.change, self.old)]

    def flags(self, share=0.2, limits=LIMITS) -> list[bool]:
        return [exceeds(r, share) or exceeds(c, limit) for r, c, limit in zip(self.ratio, self.change, limits)]

    def row(self, share=0.2, limits=LIMITS) -> tuple:
        """The key's row of a flagged-variance table."""
        sides = [v for pair in zip(self.old, self.new) for v in pair]
        return (*self.key, *sides, *self.change, *percents(self.ratio), *self.flags(share, limits), True)


def percents(ratios) -> list:
    return [None if r is None else 100 * r for r in ratios]


class Metrics:
    """The metric rows of a table folder, summed per region, date and key."""

    def __init__(self, folder: str, loaded_by: datetime | None = None):
        self.folder = folder
        self.days = defaultdict(dict)  # (region, date) -> key -> sums
        values = defaultdict(list)
        for region, day, *key, raw, cpu, sec, loaded in self.table(
            "batch_metrics", "region, eod_date, parameter_group, instance_name, model_name, calc_node_raw_hours, "
            "model_cpu_hours, security_count_thousands, loaded_at"
        ):
            if loaded_by is None or loaded <= loaded_by:
                values[region, day, *key].append((raw, cpu, sec))
        for (region, day, *key), rows in values.items():
            sums = tuple(math.fsum(v for v in column if v is not None and v == v) for column in zip(*rows))
            self.days[region, day][region, *key] = sums

    def table(self, name: str, columns: str) -> list[tuple]:
        return duckdb.sql(f"SELECT {columns} FROM '{self.folder}/{name}.parquet'").fetchall()

    def moves(self, old=OLD, new=NEW, region="nam") -> list[Move]:
        """All keys of both dates; a key with a missing part is never the same key on another date."""
        found = []
        for r in {r for r, _ in self.days} if not region else {region}:
            before, after = self.days.get((r, old), {}), self.days.get((r, new), {})
            same = {k for k in before.keys() & after.keys() if None not in k}
            found += [Move(k, before[k], after[k], True, True) for k in same]
            found += [Move(k, old=v, was=True) for k, v in before.items() if k not in same]
            found += [Move(k, new=v, is_now=True) for k, v in after.items() if k not in same]
        return found

    def flagged(self, *args, **kw) -> list[Move]:
        return [m for m in self.moves(*args, **kw) if any(m.flags())]


def by(moves: list[Move], part: int) -> dict:
    groups = defaultdict(list)
    for m in moves:
        if m.key[part] is not None:
            groups[m.key[part]].append(m)
    return groups


def scores(moves: list[Move]) -> list[tuple]:
    """Per parameter group, each measure's summed change in percent of its summed old value, and the total."""
    out = []
    for group, members in by(moves, 1).items():
        old = [math.fsum(m.old[k] for m in members) for k in range(3)]
        change = [math.fsum(m.change[k] for m in members) for k in range(3)]
        weighted = percents(c / o if o else None for c, o in zip(change, old))
        out.append((group, *weighted, sum(abs(w or 0.0) for w in weighted)))
    return out


def models(moves: list[Move]) -> list[tuple]:
    """Per model, the absolute mean CPU change in percent and the absolute summed CPU change."""
    out = []
    for model, members in by(moves, 3).items():
        known = [p for m in members if (p := percents(m.ratio)[1]) is not None]
        mean = abs(math.fsum(known) / len(known)) if known else None
        out.append((model, mean, abs(math.fsum(m.change[1] for m in members))))
    return out


def ranked(rows: list[tuple], score: int, top: int) -> list[tuple]:
    """The first ``top`` rows by score, unknown ones last and equal ones by name, with their rank."""
    order = sorted(rows, key=lambda r: (r[score] is None, -round(r[score] or 0.0, 9), r[0]))
    return [(*r, rank) for rank, r in enumerate(order[:top], 1)]


def counts(moves: list[Move]) -> tuple:
    """Keys, flagged keys, and keys flagged by each measure."""
    flags = [m.flags() for m in moves]
    return (len(moves), sum(map(any, flags)), *(sum(f[k] for f in flags) for k in range(3)))
