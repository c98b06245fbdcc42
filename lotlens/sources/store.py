"""Writable tables under a shared root: appends and new table states.

Appends add new Parquet files to a table folder (created when absent) and
never rewrite stored files. Updates write a complete new state folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotlens.session import run_folder


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> TableStore:
        """A store in a fresh folder of the session's shared storage root."""
        return cls(spark, run_folder(spark, job))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def append(self, df: DataFrame, table: str) -> str:
        """Append rows as new files (creates the table if absent)."""
        df.write.mode("append").parquet(self.path(table))
        return self.path(table)

    def write_state(self, df: DataFrame, table: str) -> DataFrame:
        """Write a complete new state of ``table`` and return it, read back."""
        path = f"{self.path(table)}/state={uuid.uuid4().hex}"
        df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_text(self, lines: DataFrame, table: str) -> str:
        """Write one text line per row of the single string column."""
        lines.write.mode("error").text(self.path(table))
        return self.path(table)

    def read(self, table: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
