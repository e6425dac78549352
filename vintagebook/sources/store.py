"""Versioned tables in a shared folder, for jobs that update a stored table.

Each update writes a complete new version next to the old ones, in a
folder of its own; Spark's commit protocol marks it complete with a
``_SUCCESS`` file. Readers take the complete version with the highest tag,
so a job that dies mid-write leaves the previous version in force, and a
retried update simply writes another complete copy. A table may drop the
oldest versions that it wrote itself, so that frequent updates don't pile up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A table stored as successive complete versions under ``path``.

    With a ``schema``, a table without any version reads as an empty one. With
    ``keep``, only so many of the versions written through this object stay;
    versions of earlier runs are never removed.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = (),
                 schema: StructType | None = None, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.schema = schema
        self.keep = keep
        self._written: list[str] = []

    def versions(self) -> list[tuple[int, str]]:
        """Complete versions as (tag, path), oldest first."""
        fs, root, jvm = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append((int(name[2:].split("-")[0]), status.getPath().toString()))
        return sorted(found)

    def children(self, version_path: str) -> list[tuple[str, str]]:
        """(name, path) of the folders directly inside a version."""
        fs, root, _ = _fs(self.spark, version_path)
        return [(st.getPath().getName(), st.getPath().toString())
                for st in fs.listStatus(root) if st.isDirectory()]

    def newest_parts(self, column: str) -> dict[str, str]:
        """For tables whose versions rewrite only some values of a partition
        column: the newest folder of each value, by the folder's name."""
        latest: dict[str, str] = {}
        for _, version in reversed(self.versions()):
            for name, path in self.children(version):
                if name.startswith(f"{column}=") and name not in latest:
                    latest[name] = path
        return latest

    def latest_tag(self) -> int | None:
        v = self.versions()
        return v[-1][0] if v else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one with a tag below ``before``."""
        v = [x for x in self.versions() if before is None or x[0] < before]
        if not v:
            return None if self.schema is None else self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(v[-1][1])

    def write(self, df: DataFrame, tag: int) -> str:
        """Write ``df`` as version ``tag`` in a fresh folder."""
        out = f"{self.path}/v={tag:012d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(out)
        self._written.append(out)
        while self.keep and len(self._written) > self.keep:
            fs, oldest, _ = _fs(self.spark, self._written.pop(0))
            fs.delete(oldest, True)
        return out
