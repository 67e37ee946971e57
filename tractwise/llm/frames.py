"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything else is part of a word.
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, at any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP, -1), "")


def total_bytes(df: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column, plus one per row."""
    size = F.sum(F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1)
    return int(df.agg(F.coalesce(size, F.lit(0)).alias("n")).first()["n"])


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of frames that nothing refers to any more.

    It does so when the driver collects garbage, which may take half an hour. Long
    jobs call this after a checkpoint, so that disks hold one phase at a time.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
