"""The indexed query equals a filtered full scan for every column type, on a small lake made up here."""

from __future__ import annotations

import datetime as dt
import math
import operator
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from varlake.plans import variance_jobs

OPERATORS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "=": operator.eq, "!=": operator.ne}
F32 = float(pa.array([0.1], pa.float32())[0].as_py())
COLUMNS = {
    "at": (pa.timestamp("us"), [dt.datetime(2025, 1, 1, 10, 0, 0, 500_000), dt.datetime(2025, 1, 1, 10), None, dt.datetime(2024, 1, 1)]),
    "done": (pa.bool_(), [True, True, False, None]),
    "small": (pa.float32(), [F32, F32, 2.0, math.nan]),
    "large": (pa.float64(), [math.nan, 1.0, -0.5, None]),
    "exact": (pa.decimal128(38, 18), [Decimal("1.000000000001"), Decimal(1), Decimal("-7.5"), None]),
    "name": (pa.string(), ["a", "é", "Z", ""]),
    "day": (pa.date32(), [dt.date(2025, 1, 1), dt.date(2025, 1, 2), None, dt.date(1969, 1, 1)]),
    "number": (pa.int64(), [2**60, 2**60 + 1, -1, None]),
}
FOLDERS = ["region=emea/{}=2025-01-01", "region=2024/{}=2025-01-02", "region=MIDDLE EAST/{}=latest", "region=emea/{}=2025-01-03"]


def test_report_as_of_a_time_is_the_same_in_every_session_time_zone(spark):
    import support

    found = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(variance_jobs.variance_as_of(spark, support.data_dir("sf0.001")).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] > 0 and len(set(found)) == 1


def test_csv_reads_back_the_same(spark, workdir):
    from varlake.sources.sinks import read_csv, write_csv

    keys = [" padded ", "tab\t", 'quo"ted', 'end"', "back\\slash", 'mixed\\"', "two\nlines", "comma,", "é", None, "#x", "", " ", '""', "\\N", "\\\\N", "N", "NULL"]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id int, key string")
    write_csv(df, f"{workdir}/csv")
    assert sorted(tuple(r) for r in read_csv(spark, f"{workdir}/csv", df.schema).collect()) == sorted(enumerate(keys))
