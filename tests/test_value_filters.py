"""Bloom filters of file values: no held value is ever missed, and most files without one are skipped. All values are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from varlake.operators import value_filters as vf

ODD = ["", " ACC 1", "acc 1", "ACC 1", "é" * 500, None]


@pytest.fixture(scope="module")
def held():
    """Accounts per file: a few each, one file with many, one with odd values, one with nothing but NULLs."""
    rng = random.Random(8)
    files = {f"f{k}": [f"A{rng.randrange(10**6)}" for _ in range(30)] for k in range(60)}
    return {**files, "large": [f"A{k}" for k in range(12_000)], "odd": ODD * 2, "nulls": [None, None]}


def test_filters_admit_all_held_values_and_few_others(spark, held):
    rows = spark.createDataFrame([(f, 1, v) for f, values in held.items() for v in values], "file_name string, file_size long, code string")
    filters = vf.value_filters(rows, "code").cache()
    assert filters.where("file_name = 'large'").count() == 4
    files = rows.select("file_name", "file_size").distinct()
    asked = [*(v for v in ODD if v is not None), held["f3"][4], held["f9"][0], "A11999", "none has this"]
    for value in asked:
        due = {f for f, values in held.items() if value in values}
        found = {r.file_name for r in vf.files_that_may_hold(files, filters, "code", [value]).collect()}
        assert due <= found and len(found - due) <= 2, value
    every = [v for v in held["large"][::400]]
    assert "large" in {r.file_name for r in vf.files_that_may_hold(files, filters, "code", every).collect()}
    changed = files.withColumn("file_size", F.lit(2).cast("long"))
    assert vf.files_that_may_hold(changed, filters, "code", ["none has this"]).count() == len(held)


def test_making_filters_reads_the_rows_once(spark, workdir):
    os.makedirs(workdir, exist_ok=True)
    log = f"{workdir}/reads"

    def read(batches):
        with open(log, "a") as handle:
            handle.write("x")
        yield from batches

    given = spark.createDataFrame([("f", 1, "A1"), ("f", 1, "A2"), ("g", 1, None)], "file_name string, file_size long, code string")
    filters = vf.value_filters(given.coalesce(1).mapInArrow(read, given.schema), "code")
    assert {(r.file_name, r.bitmaps) for r in filters.collect()} == {("f", 1), ("g", 0)}
    assert os.path.getsize(log) == 1
