"""A keyed result table that streaming jobs update once per micro-batch.

Plain Parquet has no MERGE, so each micro-batch writes a new version of the table under
``v=<batch_id>``: the previous committed version with the batch's keys replaced by their updated
rows. A version counts once Spark's ``_SUCCESS`` marker is in it. Writing version ``batch_id`` again
(after a restart replays that batch) overwrites it with the same content, so a replay neither
double-counts nor loses an update. Versions this object wrote itself are dropped once two newer
ones exist, so a long-running stream keeps a bounded number of versions; versions left by an
earlier run stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


class VersionedTable:
    """Result table at ``path`` keyed by ``keys`` (NULL key parts match NULL)."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def committed_versions(self) -> list[int]:
        """Batch ids with a complete version, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(VERSION_PREFIX):]))
        return sorted(out)

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{batch_id}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed version (older than ``before`` if given), or None if there is none."""
        versions = [v for v in self.committed_versions() if before is None or v < before]
        if not versions:
            return None
        return self.spark.read.parquet(self.version_path(versions[-1]))

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: replaces the rows of the batch's keys and writes version ``batch_id``."""
        previous = self.read(before=batch_id)
        if previous is None:
            merged = updates
        else:
            cond = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(updates[k]) for k in self.keys])
            merged = previous.join(updates.select(*self.keys), cond, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(self.version_path(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        self._drop_old_own_versions()

    def _drop_old_own_versions(self, keep: int = 2) -> None:
        """Deletes versions written by this object that are older than the ``keep`` newest."""
        newest = sorted(self.committed_versions())[-keep:]
        fs, jvm = self._fs()
        for v in list(self._written):
            if newest and v < newest[0]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(self.version_path(v)), True)
                self._written.remove(v)
