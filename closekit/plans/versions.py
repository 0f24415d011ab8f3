"""Tables that change all at once: readers see a new version when it is published, and the old one until then.

Below the root, each table has a folder of its own, and tables kept by period a folder for each period.  In these,
every write has a folder, which is never changed afterwards.  The folder published holds one small file for each
version, its manifest: which tables and periods it has, and the folders of the writes that hold their rows.  It is
written last, so a job that stops before leaves readers on the version before, with all its tables.  A new version
names the folders of what it doesn't change, so replacing one month writes one month.

Folders that neither the latest version nor the one before names are removed if the same run has written them.
Those of earlier runs stay.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "version string, note string, table string, by_period boolean, period string, written string, n bigint"

# Folder name that Spark gives to a null partition value.
_NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"


class NothingPublished(LookupError):
    """The folder holds no published version."""


class Part(NamedTuple):
    """The rows of a table, or of one of its periods, that one write brought."""

    table: str
    by_period: bool
    period: str | None
    written: str

    def folder(self, root: str) -> str:
        of_period = [f"period={_NULL_PERIOD if self.period is None else self.period}"] if self.by_period else []
        return os.path.join(root, self.table, *of_period, f"version={self.written}")


# Folders written by this run, by root, for the removal of those no longer named.
_written_here: dict[str, set[str]] = {}


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop knows it, and its file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _published(spark: SparkSession, root: str) -> tuple[str, str | None, dict[Part, int]]:
    """The latest version, its note and its parts with their row counts; an empty name if there is none."""
    # Files of a write that hasn't ended lie deeper.
    path, files = _file_system(spark, os.path.join(root, "published", "*", "part-*"))
    latest = max((file.getPath().toString() for file in files.globStatus(path) or []), default=None)
    if latest is None:
        return "", None, {}
    rows = spark.read.schema(MANIFEST).parquet(latest).collect()
    return rows[0].version, rows[0].note, {Part(r["table"], r.by_period, r.period, r.written): r.n for r in rows if r["table"]}


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType, parts: Iterable[Part]) -> DataFrame:
    folders = [part.folder(root) for part in parts if part.table == table]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", os.path.join(root, table)).parquet(*folders).select(*schema.fieldNames())


def read_published(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A table as of the latest published version; filters on the period pick folders."""
    version, _, parts = _published(spark, root)
    if not version:
        raise NothingPublished(f"no published version under {root}")
    return _read(spark, root, table, schema, parts)


class NewVersion:
    """The next version of the tables under root, unseen by readers until publish().

    keep=True starts from all that the latest version holds, keep=False from nothing.  One job at a time may publish
    under a root: the second of two that started from the same version fails.
    """

    def __init__(self, spark: SparkSession, root: str, keep: bool = False):
        self.spark, self.root = spark, root
        version, self.note, self.before = _published(spark, root)
        self.number = int(version.split("-")[0] or 0) + 1 if version else 1
        # The random part keeps what a stopped job left behind apart from this version.
        self.name = f"{self.number:08d}-{uuid.uuid4().hex[:8]}"
        self.parts = dict(self.before) if keep else {}
        self.writes = 0

    def _next_write(self) -> str:
        self.writes += 1
        return f"{self.name}-{self.writes}"

    def _add(self, parts: dict[Part, int]) -> None:
        self.parts |= parts
        _written_here.setdefault(self.root, set()).update(part.folder(self.root) for part in parts)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a whole table in place of its earlier rows and return it as written."""
        part = Part(table, False, None, self._next_write())
        rows.write.parquet(part.folder(self.root))
        self.parts = {other: n for other, n in self.parts.items() if other.table != table}
        self._add({part: None})
        return _read(self.spark, self.root, table, rows.schema, [part])

    def add_periods(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows by period beside those that the table has; returns the new rows as written.

        A period's rows are gathered first, so that files don't multiply by tasks and periods; large periods are split.
        """
        base, written = os.path.join(self.root, table), self._next_write()
        (rows.hint("rebalance", "period").withColumn("version", F.lit(written))
         .write.mode("append").partitionBy("period", "version").parquet(base))
        with_version = T.StructType([*rows.schema.fields, T.StructField("version", T.StringType())])
        every = self.spark.read.schema(with_version).parquet(base).where(F.col("version") == written)
        counts = every.groupBy("period").count().collect()
        new = {Part(table, True, r.period, written): r["count"] for r in counts}
        self._add(new)
        return _read(self.spark, self.root, table, rows.schema, new)

    def write_periods(self, table: str, rows: DataFrame, periods: list[str] | None = None) -> DataFrame:
        """Write rows by period, in place of the given periods or of the whole table; returns the new rows as written.

        A given period without rows ends up empty.
        """
        replaced = [part for part in self.parts if part.table == table and (periods is None or part.period in periods)]
        return self.replace(table, replaced, rows)

    def replace(self, table: str, replaced: Iterable[Part], rows: DataFrame) -> DataFrame:
        """Write rows by period in place of some parts of the table; returns the new rows as written."""
        written = self.add_periods(table, rows)
        for part in replaced:
            del self.parts[part]
        return written

    def read(self, table: str, schema: T.StructType, parts: Iterable[Part] | None = None) -> DataFrame:
        """A table, or some parts of it, as this version will have it."""
        return _read(self.spark, self.root, table, schema, self.parts if parts is None else parts)

    def publish(self, note: str | None = None) -> None:
        """Let readers see this version, by one small file; the note is kept with it."""
        rows = [(self.name, note, *part, n) for part, n in self.parts.items()] or [(self.name, note, *[None] * 5)]
        manifest = os.path.join(self.root, "published", f"{self.number:08d}")
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(manifest)
        self._remove_unnamed(manifest)

    def _remove_unnamed(self, manifest: str) -> None:
        """Remove what this run has written and neither this version nor the one before needs."""
        here = _written_here.setdefault(self.root, set())
        here.add(manifest)
        named = {part.folder(self.root) for part in (*self.parts, *self.before)}
        named |= {manifest, os.path.join(self.root, "published", f"{self.number - 1:08d}")}
        for folder in here - named:
            path, files = _file_system(self.spark, folder)
            files.delete(path, True)
        here &= named
