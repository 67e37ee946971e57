"""Export a table as Parquet files with an optional CSV sample."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_table(
    df: DataFrame,
    parquet_path: str,
    csv_path: str | None = None,
    sample_fraction: float | None = None,
    seed: int = 7,
) -> DataFrame:
    """Write every row to ``parquet_path``, replacing earlier content.

    With a sample fraction, also write a CSV folder with a header row in which
    each row is kept independently with that probability. Returns the Parquet
    folder read back with the source schema, so string keys keep their
    leading zeros.
    """
    df.write.mode("overwrite").parquet(parquet_path)
    if sample_fraction is not None:
        if csv_path is None:
            raise ValueError("a CSV sample needs csv_path")
        if not 0 <= sample_fraction <= 1:
            raise ValueError("sample_fraction must lie in [0, 1]")
        sample = df.sample(withReplacement=False, fraction=float(sample_fraction), seed=seed)
        spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        sample.write.mode("overwrite").options(header=True, **spaces).csv(csv_path)
    return df.sparkSession.read.schema(df.schema).parquet(parquet_path)


def read_csv_export(df_schema, spark, csv_path: str) -> DataFrame:
    """Read a CSV export back with an explicit schema, so no type is guessed."""
    return spark.read.schema(df_schema).option("header", True).csv(csv_path)
