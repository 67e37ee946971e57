"""Cleaned source tables: one row per block group, one name per county.

Deliveries list some block groups twice, as exact repeats or as revisions that
contradict each other, and some keys lost their leading zero. A repeat multiplies in
every join of the model. Cleaning finds the keys listed more than once by one
fingerprint per row, so only keys and fingerprints are shuffled, and saves them as a
small table. The cleaned tables are views that leave those rows out while they scan, so
the model's own statements run over them unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import q
from ..sources import SourceTables, materialize_table
from ..spec import COUNTY_TABLE, DEFAULT_SPEC, KEY, MARTS_DB, STAGING_DB, SUBJECTS, YEAR, CensusSpec, subject_table
from .marts import MART_BLOCK_GROUP_FACT_DUCKDB, in_fact_order, scored_fact_sql
from .staging import health_geo_sql, income_brackets_sql, labor_housing_sql

REPEATS_TABLE = "repeated_block_groups"
UNRESOLVED_TABLE = "unresolved_source_rows"
CLEAN_FACT_TABLE = "mart_clean_block_group_fact"

#: Names one row of a Parquet source; of equal rows, the one with the lowest number stays.
PLACE = "xxhash64(_metadata.file_path, _metadata.row_index)"


def repaired_key(key: str = q(KEY)) -> str:
    """An 11-digit key with its leading zero back; other keys as they are."""
    return f"CASE WHEN length({key}) = 11 AND NOT {key} RLIKE '[^0-9]' THEN concat('0', {key}) ELSE {key} END"


def sound_key(key: str) -> str:
    """Whether a repaired key has exactly 12 ASCII digits."""
    return f"(length({key}) = 12 AND NOT {key} RLIKE '[^0-9]')"


@dataclass(frozen=True)
class CleanedTables:
    """The cleaned form of some source tables; the staging layer reads it like them."""

    sources: SourceTables
    repeats: str

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def columns(self, name: str) -> list[str]:
        return self.sources.columns(name)

    def relation(self, name: str) -> str:
        if name == COUNTY_TABLE:
            return f"({clean_counties_sql(self.sources)})"
        columns = self.columns(name)
        if not name.startswith("cbg_b"):
            return self.sources.relation(name)
        cells = ", ".join(q(c) for c in columns if c != KEY)
        return f"""(SELECT r.{q(KEY)}, {cells} FROM (
  SELECT {repaired_key()} AS {q(KEY)}, {cells}, {PLACE} AS _place FROM {self.sources.relation(name)}
) r LEFT ANTI JOIN {self.repeats} v
  ON v.table_name = '{name}' AND v.block_group = r.{q(KEY)} AND (v.conflicting OR v.place <> r._place)
WHERE {sound_key("r." + q(KEY))})"""

    def read(self, name: str) -> DataFrame:
        return self.spark.sql(f"SELECT * FROM {self.relation(name)}")


def clean_counties_sql(sources: SourceTables) -> str:
    """One row per county code, both parts padded; of several names the first one."""
    tidy = lambda c: f"regexp_replace(trim({q(c)}), ' +', ' ')"
    county = "CASE WHEN length(`COUNTY_FIPS`) < 3 THEN lpad(`COUNTY_FIPS`, 3, '0') ELSE `COUNTY_FIPS` END"
    return f"""SELECT STATE_FIPS, COUNTY_FIPS, name.STATE, name.COUNTY FROM (
  SELECT lpad(`STATE_FIPS`, 2, '0') AS STATE_FIPS, {county} AS COUNTY_FIPS,
    min(struct({tidy("STATE")} AS STATE, {tidy("COUNTY")} AS COUNTY)) AS name
  FROM {sources.relation(COUNTY_TABLE)} GROUP BY 1, 2)"""


def repeated_keys(sources: SourceTables, tables: Sequence[str]) -> DataFrame:
    """The sound keys that a subject table lists more than once, and whether their rows differ.

    Hashes skip nulls, so a row's fingerprint also covers which cells are null. All tables
    are grouped at once, by table and key: groups of each table by itself would meet in
    the same few tasks when they are put together.
    """
    stacked = None
    for table in tables:
        cells = [F.col(q(c)) for c in sources.columns(table) if c != KEY]
        prints = F.xxhash64(*cells, *[c.isNull() for c in cells]).alias("print")
        rows = sources.read(table).select(F.lit(table).alias("table_name"), F.expr(repaired_key()).alias("block_group"), prints, F.expr(PLACE).alias("place"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    keys = stacked.where(sound_key("block_group")).groupBy("table_name", "block_group")
    found = keys.agg(F.count("*").alias("n"), F.min("print").alias("low"), F.max("print").alias("high"), F.min("place").alias("place"))
    return found.where("n > 1").select("table_name", "block_group", (F.col("low") < F.col("high")).alias("conflicting"), "place")


def unresolved_rows(sources: SourceTables, table: str, repeats: DataFrame) -> DataFrame:
    """Whole rows, as delivered, with an unusable key or one whose rows contradict each other."""
    rows = sources.read(table).withColumn("_key", F.expr(repaired_key()))
    sound = F.coalesce(F.expr(sound_key("_key")), F.lit(False))
    conflicts = repeats.where((F.col("table_name") == table) & F.col("conflicting")).select(F.col("block_group").alias("_key"))
    bad = rows.where(~sound).unionByName(rows.where(sound).join(conflicts, "_key", "left_semi"))
    return bad.drop("_key").withColumn("table_name", F.lit(table))


def clean_views(sources: SourceTables, subjects: Sequence[str] = SUBJECTS, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> CleanedTables:
    """Find the repeated keys of some subjects and return their cleaned tables."""
    repeats = repeated_keys(sources, [subject_table(s, y) for s in subjects for y in spec.years])
    materialize_table(repeats, namespace, REPEATS_TABLE)
    return CleanedTables(sources, q(f"{namespace}.{REPEATS_TABLE}"))


def clean_tables(sources: SourceTables, subjects: Sequence[str] = SUBJECTS, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> CleanedTables:
    """The cleaned tables, after writing the rows that can't be resolved to the
    quarantine table."""
    cleaned = clean_views(sources, subjects, spec, namespace)
    repeats = sources.spark.table(cleaned.repeats)
    bad = [unresolved_rows(sources, subject_table(s, y), repeats) for s in subjects for y in spec.years]
    merged = bad[0]
    for more in bad[1:]:
        merged = merged.unionByName(more, allowMissingColumns=True)
    materialize_table(merged, namespace, UNRESOLVED_TABLE, partition_by=["table_name"])
    return cleaned


def clean_fact(tables: CleanedTables, cells: Mapping[str, Sequence[str]] | None = None, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """The fact over cleaned tables, with one row per block group and year. ``cells``
    names survey cells per subject that each row also takes from its source rows."""
    income, labor, housing, health = ({c: q(c) for c in (cells or {}).get(s, ())} for s in ("b19", "b23", "b25", "b27"))
    relations = (
        income_brackets_sql(tables, spec, income), labor_housing_sql(tables, spec, housing, labor), health_geo_sql(tables, spec, more=health)
    )
    return tables.spark.sql(scored_fact_sql(tuple(f"({r})" for r in relations), spec, (*labor, *housing), tuple(health), tuple(income)))


def write_clean_fact(fact: DataFrame, namespace: str = MARTS_DB) -> DataFrame:
    return in_fact_order(materialize_table(fact, namespace, CLEAN_FACT_TABLE, partition_by=[YEAR]))


# DuckDB statement of the cleaned fact over the raw tables, used by the tests: the
# cleaned tables take the raw tables' names, and the fact's own statement reads them.
_CLEAN_SUBJECT_DUCKDB = """{table} AS (
  SELECT * FROM (SELECT DISTINCT * REPLACE (
      CASE WHEN regexp_full_match(CENSUS_BLOCK_GROUP, '[0-9]{{11}}') THEN '0' || CENSUS_BLOCK_GROUP ELSE CENSUS_BLOCK_GROUP END
      AS CENSUS_BLOCK_GROUP) FROM main.{table})
  WHERE regexp_full_match(CENSUS_BLOCK_GROUP, '[0-9]{{12}}')
  QUALIFY count(*) OVER (PARTITION BY CENSUS_BLOCK_GROUP) = 1)"""

CLEAN_SOURCES_DUCKDB = ",\n".join(
    [_CLEAN_SUBJECT_DUCKDB.format(table=subject_table(s, y)) for s in SUBJECTS for y in (2019, 2020)]
    + ["""cbg_fips_codes AS (
  SELECT code[:2] AS STATE_FIPS, code[3:] AS COUNTY_FIPS, STATE, COUNTY FROM (
    SELECT lpad(STATE_FIPS, 2, '0') || CASE WHEN length(COUNTY_FIPS) < 3 THEN lpad(COUNTY_FIPS, 3, '0') ELSE COUNTY_FIPS END AS code,
      regexp_replace(trim(STATE), ' +', ' ', 'g') AS STATE, regexp_replace(trim(COUNTY), ' +', ' ', 'g') AS COUNTY
    FROM main.cbg_fips_codes)
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY STATE, COUNTY) = 1)"""]
)
CLEAN_FACT_DUCKDB = f"WITH {CLEAN_SOURCES_DUCKDB}\nSELECT * FROM ({MART_BLOCK_GROUP_FACT_DUCKDB})"
