"""Partition values and table names taken from object paths.

Lake paths look like ``<root>/<table>/region=<r>/eod_date=<yyyy-mm-dd>/<object>``. The metrics tree
spells the date directory ``eod-date=``; both spellings are accepted. Region values are
percent-escaped on storage (``MIDDLE%20EAST``) and are decoded here, keeping their case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varlake.functions.expr import decoded, valid_date

REGION_PATTERN = r"(?:^|/)region=([^/]+)/"
DATE_PATTERN = r"(?:^|/)eod[-_]date=([^/]*)/"


def _extract(path: Column, pattern: str) -> Column:
    """First group of ``pattern`` in ``path``, NULL when it does not match."""
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def region_of(path: Column) -> Column:
    """Decoded value of the ``region=`` directory, NULL when the path has none."""
    return decoded(_extract(path, REGION_PATTERN))


def eod_date_of(path: Column) -> Column:
    """Date of the ``eod_date=`` or ``eod-date=`` directory; NULL if absent or not a real date."""
    return valid_date(_extract(path, DATE_PATTERN))


def table_of(path: Column, root: str) -> Column:
    """First path segment below ``root`` (the table directory); NULL outside the root or empty."""
    prefix = root if root.endswith("/") else root + "/"
    rest = F.when(path.startswith(F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30))
    name = F.substring_index(rest, "/", 1)
    return F.when(rest.contains("/") & (name != ""), name)


def is_data_file(path: Column, size: Column) -> Column:
    """A non-empty Parquet data file with a region and a valid date directory in its path.

    Markers (``_SUCCESS``), checksum side files (``.crc``), zero-byte files and partitions that are
    not dates (``eod_date=latest``) are left out.
    """
    return (
        path.endswith(".parquet")
        & (size > 0)
        & region_of(path).isNotNull()
        & eod_date_of(path).isNotNull()
    )
