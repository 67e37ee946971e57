"""Where the raw survey tables live.

A build reads twelve named tables. They may sit in a folder as Parquet files
(``<folder>/<name>.parquet``, one file or folder per table) or in a catalog
namespace (``<namespace>.<name>``), for example the staging snapshot. Both
forms give Spark SQL relation text, so views defined over them stay plain SQL
and Catalyst sees the scans, their pruned columns and their pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions import q


@dataclass(frozen=True)
class SourceTables:
    """A set of named tables in one folder or one catalog namespace."""

    spark: SparkSession
    folder: str | None = None
    namespace: str | None = None

    def __post_init__(self):
        if (self.folder is None) == (self.namespace is None):
            raise ValueError("give exactly one of folder or namespace")

    @classmethod
    def parquet_folder(cls, spark: SparkSession, folder: str) -> "SourceTables":
        return cls(spark, folder=folder.rstrip("/"))

    @classmethod
    def catalog(cls, spark: SparkSession, namespace: str) -> "SourceTables":
        return cls(spark, namespace=namespace)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError("catalog tables have no folder path")
        return f"{self.folder}/{name}.parquet"

    def relation(self, name: str) -> str:
        """SQL text naming the table, usable after ``FROM``."""
        if self.folder is not None:
            return f"parquet.`{self.path(name)}`"
        return q(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        if self.folder is not None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.table(f"{self.namespace}.{name}")

    def columns(self, name: str) -> list[str]:
        """Column names of a table exactly as stored, in stored order."""
        return self.read(name).columns

    def describe(self) -> str:
        return self.folder if self.folder is not None else f"namespace {self.namespace}"
