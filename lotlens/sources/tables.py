"""Typed scans of the auction tables and writes of new table states.

Parquet tables are immutable here: every update (dedup, backfill, quote
update, quarantine) produces a *new table state* written to a new folder,
never an in-place rewrite of the folder being read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lotlens.schemas import TABLES


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str,
               cols: Iterable[str] | None = None) -> DataFrame:
    """Scan ``table`` under ``base_dir`` with its declared schema.

    Projection is applied on the scan so Parquet reads only those columns.
    """
    df = spark.read.schema(TABLES[table]).parquet(table_path(base_dir, table))
    if cols is not None:
        df = df.select(*cols)
    return df


def scan_table(spark: SparkSession, path: str, table: str,
               cols: Iterable[str] | None = None) -> DataFrame:
    """Typed scan and projection of a table stored at an explicit path."""
    df = spark.read.schema(TABLES[table]).parquet(path)
    return df.select(*cols) if cols is not None else df


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Structured Streaming source over the Parquet files arriving in ``folder``.

    ``file_glob`` restricts the stream to matching file names (e.g. one
    table's files in a shared folder); the schema is declared, not inferred.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_source(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file pattern by which :func:`file_stream` reads ``table``.

    A table under ``base_dir`` is one Parquet file or a folder of them.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, table))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(base_dir, table), None
    return base_dir, path.getName()
