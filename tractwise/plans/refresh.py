"""Whole-model runs: a full refresh, and the replacement of one vintage.

A full refresh snapshots the raw tables, checks their columns, publishes the
staging views over the snapshot and writes both marts. Every step replaces
what it writes, so a rerun, or a restart after a stop, converges to the same
tables. A missing column stops the run before any mart is written.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ..functions import q
from ..sources import SourceTables, delivery_mark, replace_partition, required_column_check, snapshot_tables, table_exists
from ..spec import DEFAULT_SPEC, MARTS_DB, SOURCE_TABLES, STAGING_DB, YEAR, CensusSpec
from .marts import (
    FACT_COLUMNS,
    FACT_TABLE,
    SUMMARY_TABLE,
    build_fact,
    national_summary,
    read_fact,
    read_summary,
    scored_fact_sql,
    staging_queries,
    write_fact,
    write_summary,
)
from .staging import publish_staging

#: The raw tables that the fact is built from.
FACT_SOURCES = tuple(DEFAULT_SPEC.required_columns())


def build_marts(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, made_from: str = "") -> DataFrame:
    """Check columns, publish the staging views over ``sources`` and write the
    fact and summary marts, noting the delivery that they come from. Returns the
    written summary."""
    required_column_check(sources, spec.required_columns(), strict=True)
    publish_staging(sources, spec, STAGING_DB)
    fact = write_fact(build_fact(sources.spark, spec, STAGING_DB), MARTS_DB, made_from)
    return write_summary(national_summary(fact), MARTS_DB, made_from)


def full_refresh(raw: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Snapshot the twelve raw tables into staging, then rebuild both marts
    from the snapshot. Returns the summary rows of the run."""
    snapshot_tables(raw, SOURCE_TABLES, STAGING_DB).collect()
    snapshot = SourceTables.catalog(raw.spark, STAGING_DB)
    return build_marts(snapshot, spec, delivery_mark(raw, FACT_SOURCES) if spec == DEFAULT_SPEC else "")


def replace_vintage(sources: SourceTables, year: int, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Rebuild one year of the fact table from that year's tables and replace
    only that year's partition; other years stay as they are.

    When no fact table exists yet, the whole fact is built first. Returns the
    table after the replacement.
    """
    spark = sources.spark
    if not table_exists(spark, MARTS_DB, FACT_TABLE):
        publish_staging(sources, spec, STAGING_DB)
        write_fact(build_fact(spark, spec, STAGING_DB), MARTS_DB)
    one_year = replace(spec, years=(int(year),))
    required_column_check(sources, one_year.required_columns(), strict=True)
    rows = spark.sql(scored_fact_sql(staging_queries(sources, one_year), one_year)).select(*[q(c) for c in FACT_COLUMNS if c != YEAR])
    replace_partition(rows, MARTS_DB, FACT_TABLE, YEAR, int(year))
    return read_fact(spark, MARTS_DB)


def refresh_summary(sources: SourceTables, year: int, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Take in one year's delivery: replace that year in the fact, then in the summary.

    Tiers and years are groups of their own, so the year's new rows alone decide its part
    of the summary; no other year is read. A run repeated after a stop ends with the same
    tables. A table that doesn't exist yet is built from all years of the sources first.
    """
    spark = sources.spark
    if not table_exists(spark, MARTS_DB, SUMMARY_TABLE):
        write_summary(national_summary(spark.sql(scored_fact_sql(staging_queries(sources, spec), spec))), MARTS_DB)
    fact = replace_vintage(sources, year, spec)
    rows = national_summary(fact.where(fact[YEAR] == int(year))).drop(YEAR)
    replace_partition(rows, MARTS_DB, SUMMARY_TABLE, YEAR, int(year))
    return read_summary(spark, MARTS_DB)
