"""Data checks of each layer: counts, distributions, means, audits, funnel.

Every check is one Spark job over the whole input. Audits that look at
repeated keys aggregate with map-side combine first, so a key listed a
million times reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import exact_mean, q
from ..operators.relational import fits_broadcast, vintage_row_counts
from ..sources import SourceTables, materialize_table
from ..spec import (
    CENTROID_TABLE,
    COUNTY_TABLE,
    DEFAULT_SPEC,
    KEY,
    OUT_KEY,
    YEAR,
    CensusSpec,
    subject_table,
)
from .marts import MART_BLOCK_GROUP_FACT_DUCKDB, joined_sql, staging_queries
from .staging import (
    STG_HEALTH_GEO_DUCKDB,
    STG_INCOME_BRACKETS_DUCKDB,
    STG_LABOR_HOUSING_DUCKDB,
    counties_sql,
    health_sql,
)

KEY_PATTERN = r"\A[0-9]{12}\z"
"""A well-formed block-group key: exactly 12 ASCII digits."""


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def income_tier_distribution(income: DataFrame) -> DataFrame:
    """Staged rows per (income tier, year), repeats included."""
    return (
        income.groupBy("income_tier", YEAR)
        .agg(F.count(F.lit(1)).alias("cbg_count"))
        .orderBy(YEAR, "income_tier")
    )


def null_median_count(income: DataFrame) -> DataFrame:
    """Staged income rows whose median household income is missing."""
    return income.agg(F.count_if(F.col("median_hh_income").isNull()).alias("null_median_income"))


def labor_housing_rate_means(labor_housing: DataFrame) -> DataFrame:
    """Per year, exact unweighted means of the unemployment and rent rates."""
    return (
        labor_housing.groupBy(YEAR)
        .agg(
            F.expr(f"CAST({exact_mean('unemployment_rate_pct', 2, 2)} AS DOUBLE)").alias("avg_unemployment"),
            F.expr(f"CAST({exact_mean('rent_burden_rate_pct', 2, 2)} AS DOUBLE)").alias("avg_rent_burden"),
        )
        .orderBy(YEAR)
    )


def health_rate_means(health_geo: DataFrame) -> DataFrame:
    """Per year, the exact unweighted mean uninsured rate."""
    return (
        health_geo.groupBy(YEAR)
        .agg(F.expr(f"CAST({exact_mean('uninsured_rate_pct', 2, 2)} AS DOUBLE)").alias("avg_uninsured_rate"))
        .orderBy(YEAR)
    )


def state_coverage(health_geo: DataFrame) -> DataFrame:
    """Exact number of distinct non-null state names."""
    return health_geo.agg(F.count_distinct("state").alias("state_count"))


def risk_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per (risk label, year)."""
    return (
        fact.groupBy("risk_label", YEAR)
        .agg(F.count(F.lit(1)).alias("cbg_count"))
        .orderBy(YEAR, "risk_label")
    )


def relation_row_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(relation_name, total_rows)`` row per named relation."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(name).alias("relation_name"), "total_rows")
            for name, df in relations.items()
        ]
    )


def source_row_counts(sources: SourceTables, years: Sequence[int] = DEFAULT_SPEC.years, subject: str = "b19") -> DataFrame:
    """Row count of each year's table of one subject, the year as text."""
    return vintage_row_counts({y: sources.read(subject_table(subject, y)) for y in years}).select(
        "row_count", "survey_year"
    )


def _zero_filled(spark: SparkSession, counts: DataFrame, keys: Sequence[tuple], key_names: Sequence[str], value: str) -> DataFrame:
    """Left-join aggregated counts onto the full grid of expected keys, 0 where absent."""
    fields = [T.StructField(key_names[0], T.IntegerType(), False)] + [
        T.StructField(n, T.StringType(), False) for n in key_names[1:]
    ]
    grid = spark.createDataFrame(list(keys), T.StructType(fields))
    return (
        grid.join(counts, list(key_names), "left")
        .select(*key_names, F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
        .orderBy(*key_names)
    )


#: States a complete load covers: the fifty, the federal district and Puerto Rico.
STATE_COUNT = 52


def quality_report(
    sources: SourceTables,
    income: DataFrame,
    health_geo: DataFrame,
    fact: DataFrame,
    summary: DataFrame,
    spec: CensusSpec = DEFAULT_SPEC,
    least_rows: int = 1,
) -> DataFrame:
    """One row per check of a load and build: the number found, and whether it passes.

    A failed check is a row like any other. Each relation is aggregated once; the
    parts of a number that come from two relations are summed at the end.
    """
    by_key = fact.groupBy(OUT_KEY, YEAR).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("adversity_score").between(0, 100)).alias("outside")
    )
    repeated = by_key.agg(
        F.sum("n").alias("fact_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("outside").alias("scores_out_of_range"),
        F.sum("n").alias("summary_difference"),
    )
    parts = [
        *[sources.read(subject_table("b19", y)).agg(F.count(F.lit(1)).alias(f"income_rows_{y}")) for y in spec.years],
        income.agg(
            F.countDistinct("income_tier", YEAR).alias("tier_years"),
            F.count_if(F.col("median_hh_income").isNull()).alias("null_medians"),
        ),
        health_geo.agg(F.countDistinct("state").alias("states")),
        repeated,
        summary.agg((-F.sum("cbg_count")).alias("summary_difference")),
    ]
    rows = _union_all([p.unpivot([], p.columns, "check_name", "found") for p in parts])
    observed = rows.groupBy("check_name").agg(F.coalesce(F.sum("found"), F.lit(0)).cast("long").alias("observed"))
    found, name = F.col("observed"), F.col("check_name")
    passed = (
        F.when(name.startswith("income_rows_"), found >= least_rows)
        .when(name == "fact_rows", found >= 1)
        .when(name == "tier_years", found == len(spec.tier_labels) * len(spec.years))
        .when(name == "states", found == STATE_COUNT)
        .otherwise(found == 0)
    )
    return observed.withColumn("passed", passed)


FUNNEL_STAGES = ("income_raw", "income_staged", "labor_housing_staged", "health_geo_staged", "joined", "fact")


def row_funnel(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per year at each step from the raw income table to the fact."""
    spark = sources.spark
    income, labor, health = staging_queries(sources, spec)
    raw = [
        sources.read(subject_table("b19", y)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(int(y)).alias(YEAR), F.lit("income_raw").alias("stage"), "rows")
        for y in spec.years
    ]
    per_year = {
        "income_staged": spark.sql(f"SELECT * FROM {income}"),
        "labor_housing_staged": spark.sql(f"SELECT * FROM {labor}"),
        "health_geo_staged": spark.sql(f"SELECT * FROM {health}"),
    }
    staged = [
        df.groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows")).select(YEAR, F.lit(stage).alias("stage"), "rows")
        for stage, df in per_year.items()
    ]
    # One pass over the three-way join counts both the joined rows and the
    # rows that pass the fact's reliability filter (scoring drops no row).
    reliable = F.col("median_hh_income").isNotNull() & (F.col("hh_total") > int(spec.min_households))
    joined = (
        spark.sql(joined_sql(income, labor, health))
        .groupBy(YEAR)
        .agg(F.count(F.lit(1)).alias("joined"), F.count_if(reliable).alias("fact"))
        .select(YEAR, F.expr("stack(2, 'joined', joined, 'fact', fact) AS (stage, rows)"))
    )
    counts = _union_all(raw + staged + [joined])
    keys = [(int(y), s) for y in spec.years for s in FUNNEL_STAGES]
    return _zero_filled(spark, counts, keys, (YEAR, "stage"), "rows")


GEOGRAPHY_REASONS = ("no_county", "no_centroid", "neither")


def geography_match_audit(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Insurance rows that the county or centroid lookup drops, per year and reason.

    Each lookup is reduced to its distinct keys first, so a flag never
    multiplies rows; the county keys are a fixed-size dimension.
    """
    spark = sources.spark
    health = spark.sql(health_sql(sources, spec)).select(OUT_KEY, YEAR)
    county_keys = spark.sql(counties_sql(sources)).select("county_key").distinct().withColumn("has_county", F.lit(True))
    if fits_broadcast(sources.read(COUNTY_TABLE)):
        county_keys = F.broadcast(county_keys)
    centroid_keys = (
        sources.read(CENTROID_TABLE).select(F.col(KEY).alias(OUT_KEY)).distinct().withColumn("has_centroid", F.lit(True))
    )
    flagged = (
        health.withColumn("county_key", F.substring(OUT_KEY, 1, 5))
        .join(county_keys, "county_key", "left")
        .join(centroid_keys, OUT_KEY, "left")
    )
    has_county = F.coalesce(F.col("has_county"), F.lit(False))
    has_centroid = F.coalesce(F.col("has_centroid"), F.lit(False))
    reason = (
        F.when(~has_county & ~has_centroid, "neither")
        .when(~has_county, "no_county")
        .when(~has_centroid, "no_centroid")
    )
    counts = (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy(YEAR, "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = [(int(y), r) for y in spec.years for r in GEOGRAPHY_REASONS]
    return _zero_filled(spark, counts, keys, (YEAR, "reason"), "rows")


def duplicate_key_audit(sources: SourceTables, tables: Sequence[str]) -> DataFrame:
    """Block groups listed more than once per table, exact repeats told apart
    from conflicting revisions.

    Repeated keys are found first from key counts, which combine map-side;
    only the rows of those keys are then grouped on all their columns (nulls
    compare equal) to count distinct rows. When the repeated keys are few
    enough they are broadcast, so the other rows are filtered in place and
    never shuffled.
    """
    frames = []
    for table in tables:
        df = sources.read(table)
        repeated = (
            df.groupBy(F.col(q(KEY)).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_key")
        )
        if fits_broadcast(repeated):
            repeated = F.broadcast(repeated)
        rows = df.join(repeated, F.col(q(KEY)) == F.col("_key"), "left_semi")
        distinct_rows = rows.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
        per_key = distinct_rows.groupBy(F.col(q(KEY)).alias(OUT_KEY)).agg(
            F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        frames.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                OUT_KEY,
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
    return _union_all(frames)


QUARANTINE_TABLE = "quarantine_block_group_keys"


def split_key_format(df: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Rows with a well-formed 12-digit key, and the rest. Nothing is repaired."""
    ok = F.coalesce(F.col(q(key)).rlike(KEY_PATTERN), F.lit(False))
    return df.where(ok), df.where(~ok)


def key_format_quarantine(sources: SourceTables, tables: Sequence[str], namespace: str = "staging") -> DataFrame:
    """Write malformed-key rows of every table to one quarantine table,
    partitioned by table name, and count valid and quarantined rows per table.

    The quarantine holds each row with all its columns; columns that a table
    lacks are null there.
    """
    quarantined, counts = [], []
    for table in tables:
        df = sources.read(table)
        _, bad = split_key_format(df)
        quarantined.append(bad.withColumn("table_name", F.lit(table)))
        ok = F.coalesce(F.col(q(KEY)).rlike(KEY_PATTERN), F.lit(False))
        counts.append(
            df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(ok).alias("valid_rows")).select(
                F.lit(table).alias("table_name"),
                "total_rows",
                "valid_rows",
                (F.col("total_rows") - F.col("valid_rows")).alias("quarantined_rows"),
            )
        )
    merged = quarantined[0]
    for bad in quarantined[1:]:
        merged = merged.unionByName(bad, allowMissingColumns=True)
    materialize_table(merged, namespace, QUARANTINE_TABLE, partition_by=["table_name"])
    return _union_all(counts)



# DuckDB statements of the checks over the raw tables, used by the tests.
_SUBJECT_TABLES = [f"cbg_{s}_{y}" for s in ("b17", "b19", "b23", "b25", "b27") for y in (2019, 2020)]

INCOME_TIER_DISTRIBUTION_DUCKDB = f"""SELECT income_tier, acs_year, count(*) AS cbg_count
FROM ({STG_INCOME_BRACKETS_DUCKDB}) GROUP BY income_tier, acs_year ORDER BY acs_year, income_tier"""

NULL_MEDIAN_COUNT_DUCKDB = f"""SELECT count(*) FILTER (WHERE median_hh_income IS NULL) AS null_median_income
FROM ({STG_INCOME_BRACKETS_DUCKDB})"""


def _rate_mean_duckdb(column: str) -> str:
    v = f"CAST(round({column} * 100) AS BIGINT)"
    return f"((2 * sum({v}) + count({v})) // nullif(2 * count({v}), 0)) / 100.0"


LABOR_HOUSING_RATE_MEANS_DUCKDB = f"""SELECT acs_year,
  {_rate_mean_duckdb('unemployment_rate_pct')} AS avg_unemployment,
  {_rate_mean_duckdb('rent_burden_rate_pct')} AS avg_rent_burden
FROM ({STG_LABOR_HOUSING_DUCKDB}) GROUP BY acs_year ORDER BY acs_year"""

HEALTH_RATE_MEANS_DUCKDB = f"""SELECT acs_year, {_rate_mean_duckdb('uninsured_rate_pct')} AS avg_uninsured_rate
FROM ({STG_HEALTH_GEO_DUCKDB}) GROUP BY acs_year ORDER BY acs_year"""

STATE_COVERAGE_DUCKDB = f"SELECT count(DISTINCT state) AS state_count FROM ({STG_HEALTH_GEO_DUCKDB})"

RISK_DISTRIBUTION_DUCKDB = f"""SELECT risk_label, acs_year, count(*) AS cbg_count
FROM ({MART_BLOCK_GROUP_FACT_DUCKDB}) GROUP BY risk_label, acs_year ORDER BY acs_year, risk_label"""

RELATION_ROW_COUNTS_DUCKDB = f"""SELECT 'stg_income_brackets' AS relation_name, count(*) AS total_rows FROM ({STG_INCOME_BRACKETS_DUCKDB})
UNION ALL SELECT 'stg_labor_housing', count(*) FROM ({STG_LABOR_HOUSING_DUCKDB})
UNION ALL SELECT 'stg_health_geo', count(*) FROM ({STG_HEALTH_GEO_DUCKDB})
UNION ALL SELECT 'mart_block_group_fact', count(*) FROM ({MART_BLOCK_GROUP_FACT_DUCKDB})"""

ROW_FUNNEL_DUCKDB = f"""WITH i AS ({STG_INCOME_BRACKETS_DUCKDB}),
l AS ({STG_LABOR_HOUSING_DUCKDB}),
h AS ({STG_HEALTH_GEO_DUCKDB}),
counts AS (
  SELECT 2019 AS acs_year, 'income_raw' AS stage, count(*) AS n FROM cbg_b19_2019
  UNION ALL SELECT 2020, 'income_raw', count(*) FROM cbg_b19_2020
  UNION ALL SELECT acs_year, 'income_staged', count(*) FROM i GROUP BY acs_year
  UNION ALL SELECT acs_year, 'labor_housing_staged', count(*) FROM l GROUP BY acs_year
  UNION ALL SELECT acs_year, 'health_geo_staged', count(*) FROM h GROUP BY acs_year
  UNION ALL SELECT i.acs_year, 'joined', count(*) FROM i
    JOIN l ON i.census_block_group = l.census_block_group AND i.acs_year = l.acs_year
    JOIN h ON i.census_block_group = h.census_block_group AND i.acs_year = h.acs_year GROUP BY i.acs_year
  UNION ALL SELECT acs_year, 'fact', count(*) FROM ({MART_BLOCK_GROUP_FACT_DUCKDB}) GROUP BY acs_year
),
grid AS (
  SELECT y.acs_year, s.stage FROM (VALUES (2019), (2020)) y(acs_year),
  (VALUES ('income_raw'), ('income_staged'), ('labor_housing_staged'), ('health_geo_staged'), ('joined'), ('fact')) s(stage)
)
SELECT g.acs_year, g.stage, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c ON g.acs_year = c.acs_year AND g.stage = c.stage ORDER BY g.acs_year, g.stage"""

SOURCE_ROW_COUNTS_DUCKDB = """SELECT count(*) AS row_count, '2019' AS survey_year FROM cbg_b19_2019
UNION ALL SELECT count(*), '2020' FROM cbg_b19_2020"""

DUPLICATE_KEY_AUDIT_DUCKDB = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, k.census_block_group, k.row_count, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM (SELECT CENSUS_BLOCK_GROUP AS census_block_group, count(*) AS row_count FROM {t} GROUP BY 1 HAVING count(*) >= 2) k
JOIN (SELECT CENSUS_BLOCK_GROUP AS census_block_group, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) d
  ON k.census_block_group = d.census_block_group"""
    for t in _SUBJECT_TABLES
)

KEY_FORMAT_QUARANTINE_DUCKDB = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
  count(*) FILTER (WHERE regexp_full_match(CENSUS_BLOCK_GROUP, '[0-9]{{12}}')) AS valid_rows,
  count(*) FILTER (WHERE NOT regexp_full_match(CENSUS_BLOCK_GROUP, '[0-9]{{12}}')) AS quarantined_rows
FROM {t}"""
    for t in _SUBJECT_TABLES
)

GEOGRAPHY_MATCH_AUDIT_DUCKDB = """WITH insured AS (
  SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS acs_year FROM cbg_b27_2019 WHERE B27010e1 > 0
  UNION ALL SELECT CENSUS_BLOCK_GROUP, 2020 FROM cbg_b27_2020 WHERE B27010e1 > 0
), flagged AS (
  SELECT acs_year,
    EXISTS (SELECT 1 FROM cbg_fips_codes c WHERE lpad(c.STATE_FIPS, 2, '0') || c.COUNTY_FIPS = substr(b.cbg, 1, 5)) AS has_county,
    EXISTS (SELECT 1 FROM cbg_geographic_data g WHERE g.CENSUS_BLOCK_GROUP = b.cbg) AS has_centroid
  FROM insured b
), reasons AS (
  SELECT acs_year, CASE WHEN NOT has_county AND NOT has_centroid THEN 'neither'
                        WHEN NOT has_county THEN 'no_county' WHEN NOT has_centroid THEN 'no_centroid' END AS reason
  FROM flagged
), grid AS (
  SELECT y.acs_year, r.reason FROM (VALUES (2019), (2020)) y(acs_year),
  (VALUES ('no_county'), ('no_centroid'), ('neither')) r(reason)
)
SELECT g.acs_year, g.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM grid g LEFT JOIN reasons r ON g.acs_year = r.acs_year AND g.reason = r.reason
GROUP BY g.acs_year, g.reason ORDER BY g.acs_year, g.reason"""

SNAPSHOT_SOURCES_DUCKDB = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in _SUBJECT_TABLES + ["cbg_fips_codes", "cbg_geographic_data"]
)
