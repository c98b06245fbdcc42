"""Tables whose updates last.

A folder of versions holds, for every version, a small record of the Parquet
folders that make up each table. An update writes new folders and then one new
record, so all tables it touches change at once, and readers of an earlier
version keep what they read. Stored files are never changed or removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotlens.schemas import TABLES


class ConcurrentUpdate(RuntimeError):
    """Another update became the next version first; start again from the latest one."""


def _file(spark: SparkSession, path: str):
    """(file system, path object) for a path on whatever storage its scheme names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file at ``path`` in one step; False if there is one already."""
    files, draft = _file(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    jvm, final = spark._jvm, _file(spark, path)[1]
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark._jsc.hadoopConfiguration())
    try:
        # Unlike other ways to rename, this one never replaces a file.
        context.rename(files.makeQualified(draft), files.makeQualified(final), options)
    except Exception:
        files.delete(draft, False)
        if files.exists(final):
            return False
        raise
    return True


def _record(root: str, number: int) -> str:
    return f"{root}/versions/{number:010d}.json"


@dataclass(frozen=True)
class Version:
    """One state of all tables below ``root``: for each table, the folders that hold its rows."""

    spark: SparkSession
    root: str
    number: int
    folders: Mapping[str, tuple[str, ...]]

    def read(self, table: str) -> DataFrame:
        """The table's rows, with the declared schema if it has one."""
        return self.rows(table, *self.folders[table])

    def write(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write rows as a new folder of ``table``; they belong to no version before a commit."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def rows(self, table: str, *folders: str) -> DataFrame:
        """The table's rows in the folders that :meth:`write` returned."""
        reader = self.spark.read.schema(TABLES[table]) if table in TABLES else self.spark.read
        return reader.parquet(*folders)

    def commit(self, appended: Mapping[str, str] | None = None, replaced: Mapping[str, str] | None = None) -> Version:
        """The next version: ``appended`` folders join their tables, ``replaced`` ones take their place."""
        folders = dict(self.folders)
        for table, folder in (appended or {}).items():
            folders[table] = (*folders.get(table, ()), folder)
        folders |= {table: (folder,) for table, folder in (replaced or {}).items()}
        if not _write_new(self.spark, _record(self.root, self.number + 1), json.dumps(folders)):
            raise ConcurrentUpdate(f"version {self.number + 1} of {self.root} exists already")
        return Version(self.spark, self.root, self.number + 1, folders)


def create(spark: SparkSession, root: str, tables: Mapping[str, str]) -> Version:
    """Start version 0 at ``root`` with tables that lie elsewhere; their files stay where they are."""
    files, _ = _file(spark, root)
    folders = {t: (str(files.makeQualified(_file(spark, p)[1]).toString()),) for t, p in tables.items()}
    if not _write_new(spark, _record(root.rstrip("/"), 0), json.dumps(folders)):
        raise ConcurrentUpdate(f"{root} holds tables already")
    return Version(spark, root.rstrip("/"), 0, folders)


def has_versions(spark: SparkSession, root: str) -> bool:
    files, path = _file(spark, f"{root.rstrip('/')}/versions")
    return files.exists(path)


def latest(spark: SparkSession, root: str) -> Version:
    """The newest version of the tables at ``root``."""
    root = root.rstrip("/")
    files, folder = _file(spark, f"{root}/versions")
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    number = max(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))
    text = "\n".join(r.value for r in spark.read.text(_record(root, number)).collect())
    return Version(spark, root, number, {t: tuple(f) for t, f in json.loads(text).items()})
