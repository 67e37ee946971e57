"""The mart layer: the scored block-group fact table and its rollups.

``mart_block_group_fact`` joins the three staging views on (block group,
year), keeps reliable rows (known median, more than 50 households), and adds
the composite adversity score and the risk label. It is written partitioned
by year, so one vintage can be replaced alone and year filters prune files.

The rollups group the fact by (income tier, year). There are only a handful
of groups, so Spark's partial aggregation reduces every map task to a few
rows before the single shuffle; a hot tier costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import composite_score, q, risk_label, share_pct
from ..operators.frames import JOIN_KEYS, group_means, group_totals, label_share
from ..sources import SourceTables, materialize_table, read_partitions
from ..spec import DEFAULT_SPEC, HIGH_RISK, LOW_RISK, MARTS_DB, OUT_KEY, STAGING_DB, YEAR, CensusSpec
from .staging import (
    HEALTH_GEO_VIEW,
    INCOME_VIEW,
    LABOR_HOUSING_VIEW,
    POVERTY_DUCKDB,
    STG_HEALTH_GEO_DUCKDB,
    STG_INCOME_BRACKETS_DUCKDB,
    STG_LABOR_HOUSING_DUCKDB,
    health_geo_sql,
    income_brackets_sql,
    labor_housing_sql,
)

FACT_TABLE = "mart_block_group_fact"
SUMMARY_TABLE = "mart_national_summary"

BAND_COLUMNS = ("hh_under_25k", "hh_25k_to_50k", "hh_50k_to_100k", "hh_over_100k")

FACT_COLUMNS = (
    OUT_KEY, YEAR, "state", "county", "latitude", "longitude",
    "median_hh_income", "income_tier", "hh_total", *BAND_COLUMNS,
    "labor_force", "unemployed", "unemployment_rate_pct",
    "renter_hh_total", "rent_burdened_30_plus", "rent_severely_burdened", "rent_burden_rate_pct",
    "uninsured_working_age", "uninsured_rate_pct", "adversity_score", "risk_label",
)


def joined_sql(
    income: str, labor: str, health: str, more: Sequence[str] = (), more_health: Sequence[str] = (), more_income: Sequence[str] = ()
) -> str:
    """The three-way join of the staging relations, before any filter; ``more``
    names further columns of the labor and housing relation, ``more_health`` of the
    insurance relation, ``more_income`` of the income relation."""
    return f"""SELECT i.{q(OUT_KEY)}, i.{q(YEAR)}, h.state, h.county, h.latitude, h.longitude,
  i.median_hh_income, i.income_tier, i.hh_total, {", ".join("i." + c for c in BAND_COLUMNS)},
  l.labor_force, l.unemployed, l.unemployment_rate_pct,
  l.renter_hh_total, l.rent_burdened_30_plus, l.rent_severely_burdened, l.rent_burden_rate_pct,
  h.uninsured_working_age, h.uninsured_rate_pct{"".join(f", l.{q(c)}" for c in more)}{"".join(f", h.{q(c)}" for c in more_health)}{"".join(f", i.{q(c)}" for c in more_income)}
FROM {income} i
JOIN {labor} l ON i.{q(OUT_KEY)} = l.{q(OUT_KEY)} AND i.{q(YEAR)} = l.{q(YEAR)}
JOIN {health} h ON i.{q(OUT_KEY)} = h.{q(OUT_KEY)} AND i.{q(YEAR)} = h.{q(YEAR)}"""


def staging_relations(namespace: str = STAGING_DB) -> tuple[str, str, str]:
    return tuple(q(f"{namespace}.{v}") for v in (INCOME_VIEW, LABOR_HOUSING_VIEW, HEALTH_GEO_VIEW))


def staging_queries(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> tuple[str, str, str]:
    """The three staging relations as queries over the sources, without published views."""
    return tuple(f"({build(sources, spec)})" for build in (income_brackets_sql, labor_housing_sql, health_geo_sql))


def reliable_rows(spec: CensusSpec = DEFAULT_SPEC) -> str:
    """The fact's row filter on the joined relations."""
    return f"i.median_hh_income IS NOT NULL AND i.hh_total > {int(spec.min_households)}"


def scored_fact_sql(
    relations: tuple[str, str, str],
    spec: CensusSpec = DEFAULT_SPEC,
    more: Sequence[str] = (),
    more_health: Sequence[str] = (),
    more_income: Sequence[str] = (),
) -> str:
    """Filtered, scored and labelled rows of the join of three staging relations
    (view names or parenthesised queries), with any further columns of theirs."""
    score = composite_score(spec.score_terms)
    joined = joined_sql(*relations, more, more_health, more_income)
    joined += f"\nWHERE {reliable_rows(spec)}"
    base = ", ".join(q(c) for c in (*FACT_COLUMNS[:-2], *more, *more_health, *more_income))
    return f"""SELECT {base},
  CAST(score AS DOUBLE) AS adversity_score,
  {risk_label('score', spec.risk_threshold)} AS risk_label
FROM (SELECT *, {score} AS score FROM (
{joined}
))"""


def fact_sql(spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> str:
    """The fact over the staging views published in ``namespace``."""
    return scored_fact_sql(staging_relations(namespace), spec)


def build_fact(spark: SparkSession, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> DataFrame:
    """The fact rows as a lazy plan over the published staging views."""
    return spark.sql(fact_sql(spec, namespace))


def in_fact_order(df: DataFrame) -> DataFrame:
    """Columns in the fact's order (a partitioned table lists the year last)."""
    return df.select(*[q(c) for c in FACT_COLUMNS])


def write_fact(fact: DataFrame, namespace: str = MARTS_DB, made_from: str = "") -> DataFrame:
    """Replace the fact table, partitioned by year, and return it in fact order."""
    materialize_table(fact, namespace, FACT_TABLE, [YEAR], made_from)
    return read_fact(fact.sparkSession, namespace)


def read_fact(spark: SparkSession, namespace: str = MARTS_DB) -> DataFrame:
    """The fact table's current rows; later replacements don't change the frame."""
    return in_fact_order(read_partitions(spark, namespace, FACT_TABLE, YEAR))


SUMMARY_COLUMNS = (
    "cbg_count", "avg_median_income", "total_households", "avg_unemployment_pct", "total_unemployed",
    "avg_rent_burden_pct", "total_rent_burdened_hh", "total_severely_burdened_hh", "avg_uninsured_pct",
    "total_uninsured", "high_risk_cbg_count", "low_risk_cbg_count", "high_risk_pct", "avg_adversity_score",
)


def summary_measures() -> list[Column]:
    """Counts, exact unweighted means, totals and the risk split per group."""
    return [
        F.count(F.lit(1)).alias("cbg_count"),
        *group_means(
            {
                "avg_median_income": ("median_hh_income", 0, 0),
                "avg_unemployment_pct": ("unemployment_rate_pct", 2, 2),
                "avg_rent_burden_pct": ("rent_burden_rate_pct", 2, 2),
                "avg_uninsured_pct": ("uninsured_rate_pct", 2, 2),
                "avg_adversity_score": ("adversity_score", 1, 1),
            }
        ),
        *group_totals(
            {
                "total_households": "hh_total",
                "total_unemployed": "unemployed",
                "total_rent_burdened_hh": "rent_burdened_30_plus",
                "total_severely_burdened_hh": "rent_severely_burdened",
                "total_uninsured": "uninsured_working_age",
            }
        ),
        *label_share("risk_label", HIGH_RISK, LOW_RISK),
    ]


def tier_year_rollup(fact: DataFrame, measures: list[Column], order: tuple[str, ...]) -> DataFrame:
    """One row per (income tier, year) with the given aggregates, in ``order``."""
    return fact.groupBy("income_tier", YEAR).agg(*measures).select("income_tier", YEAR, *order)


def national_summary(fact: DataFrame) -> DataFrame:
    """Roll a fact DataFrame up by income tier and year."""
    return tier_year_rollup(fact, summary_measures(), SUMMARY_COLUMNS)


def write_summary(summary: DataFrame, namespace: str = MARTS_DB, made_from: str = "") -> DataFrame:
    """Replace the summary table, partitioned by year."""
    materialize_table(summary, namespace, SUMMARY_TABLE, [YEAR], made_from)
    return read_summary(summary.sparkSession, namespace)


def read_summary(spark: SparkSession, namespace: str = MARTS_DB) -> DataFrame:
    return read_partitions(spark, namespace, SUMMARY_TABLE, YEAR).select("income_tier", YEAR, *SUMMARY_COLUMNS)


STATE_SUMMARY_TABLE = "mart_state_summary"


def state_summary(fact: DataFrame) -> DataFrame:
    """The tier-by-year summary split by state, to show where high-risk block
    groups concentrate. A few hundred groups: partial aggregation leaves each
    map task a few hundred rows, so a state holding most rows costs nothing."""
    return (
        fact.groupBy("state", "income_tier", YEAR)
        .agg(*summary_measures())
        .select("state", "income_tier", YEAR, *SUMMARY_COLUMNS)
    )


POVERTY_TABLE = "mart_poverty_by_bracket"
POVERTY_COLUMNS = (
    "cbg_count", "cbg_with_poverty_data", "avg_poverty_rate_pct",
    "total_poverty_universe", "total_below_poverty", "poverty_share_pct",
)


def poverty_by_bracket(fact: DataFrame, poverty: DataFrame) -> DataFrame:
    """Poverty measures of the fact's block groups per income tier and year.

    Each fact row is matched with the poverty row of its block group and year
    (left join, so fact rows without poverty data still count). Of repeated
    poverty rows, the one with the largest universe, then the most people below
    the line, is used. Per
    group: fact rows, rows with a known poverty rate, the exact unweighted
    mean rate, the totals, and the pooled share ``100 * below / universe``.
    Both sides are narrow and already keyed on (block group, year), so the
    join is one exchange of each; the rollup aggregates map-side first.
    """
    measured = ["poverty_universe", "below_poverty", "poverty_rate_pct"]
    single = poverty.groupBy(*JOIN_KEYS).agg(F.max(F.struct(*measured)).alias("p")).select(*JOIN_KEYS, "p.*")
    rows = fact.select(*JOIN_KEYS, "income_tier").join(single, list(JOIN_KEYS), "left")
    measures = [
        F.count(F.lit(1)).alias("cbg_count"),
        F.count("poverty_rate_pct").alias("cbg_with_poverty_data"),
        *group_means({"avg_poverty_rate_pct": ("poverty_rate_pct", 2, 2)}),
        *group_totals({"total_poverty_universe": "poverty_universe", "total_below_poverty": "below_poverty"}),
        F.expr(share_pct("SUM(below_poverty)", "SUM(poverty_universe)", 2)).cast("double").alias("poverty_share_pct"),
    ]
    return tier_year_rollup(rows, measures, POVERTY_COLUMNS)


# Topic marts: one measure family per income tier and year.
TOPIC_MARTS = {
    "labor": (
        "mart_labor_by_bracket",
        {"avg_unemployment_pct": ("unemployment_rate_pct", 2, 2)},
        {"total_labor_force": "labor_force", "total_unemployed": "unemployed"},
    ),
    "housing": (
        "mart_housing_by_bracket",
        {"avg_rent_burden_pct": ("rent_burden_rate_pct", 2, 2)},
        {
            "total_renter_hh": "renter_hh_total",
            "total_rent_burdened_hh": "rent_burdened_30_plus",
            "total_severely_burdened_hh": "rent_severely_burdened",
        },
    ),
    "health": (
        "mart_health_by_bracket",
        {"avg_uninsured_pct": ("uninsured_rate_pct", 2, 2)},
        {"total_uninsured": "uninsured_working_age"},
    ),
}


def topic_mart(fact: DataFrame, topic: str) -> DataFrame:
    """Rows, exact mean rate and totals of one topic per income tier and year."""
    _, means, totals = TOPIC_MARTS[topic]
    measures = [F.count(F.lit(1)).alias("cbg_count"), *group_means(means), *group_totals(totals)]
    return tier_year_rollup(fact, measures, ("cbg_count", *means, *totals))


def write_topic_mart(fact: DataFrame, topic: str, namespace: str = MARTS_DB) -> DataFrame:
    table = TOPIC_MARTS[topic][0]
    return materialize_table(topic_mart(fact, topic), namespace, table)


# DuckDB statements of the marts over the raw tables, used by the tests. With
# rates U, R, H in hundredths the score in tenths is
# (11000 U + 4125 R + 6800 H + 50000) // 100000, and a half-up mean of
# integers is (2 sum + n) // (2 n).
MART_BLOCK_GROUP_FACT_DUCKDB = f"""WITH i AS ({STG_INCOME_BRACKETS_DUCKDB}),
l AS ({STG_LABOR_HOUSING_DUCKDB}),
h AS ({STG_HEALTH_GEO_DUCKDB}),
j AS (
  SELECT i.census_block_group, i.acs_year, h.state, h.county, h.latitude, h.longitude,
    i.median_hh_income, i.income_tier, i.hh_total, i.hh_under_25k, i.hh_25k_to_50k, i.hh_50k_to_100k, i.hh_over_100k,
    l.labor_force, l.unemployed, l.unemployment_rate_pct,
    l.renter_hh_total, l.rent_burdened_30_plus, l.rent_severely_burdened, l.rent_burden_rate_pct,
    h.uninsured_working_age, h.uninsured_rate_pct,
    (11000 * coalesce(CAST(round(l.unemployment_rate_pct * 100) AS BIGINT), 0)
      + 4125 * coalesce(CAST(round(l.rent_burden_rate_pct * 100) AS BIGINT), 0)
      + 6800 * coalesce(CAST(round(h.uninsured_rate_pct * 100) AS BIGINT), 0) + 50000) // 100000 AS score_tenths
  FROM i
  JOIN l ON i.census_block_group = l.census_block_group AND i.acs_year = l.acs_year
  JOIN h ON i.census_block_group = h.census_block_group AND i.acs_year = h.acs_year
  WHERE i.median_hh_income IS NOT NULL AND i.hh_total > 50
)
SELECT census_block_group, acs_year, state, county, latitude, longitude, median_hh_income, income_tier,
  hh_total, hh_under_25k, hh_25k_to_50k, hh_50k_to_100k, hh_over_100k, labor_force, unemployed,
  unemployment_rate_pct, renter_hh_total, rent_burdened_30_plus, rent_severely_burdened, rent_burden_rate_pct,
  uninsured_working_age, uninsured_rate_pct, score_tenths / 10.0 AS adversity_score,
  CASE WHEN score_tenths >= 500 THEN 'High Risk' ELSE 'Low Risk' END AS risk_label
FROM j"""


def _mean_duckdb(expr: str, scale: int) -> str:
    """Half-up mean of ``expr`` scaled to an integer by ``scale``, back as a double."""
    v = f"CAST(round({expr} * {scale}) AS BIGINT)"
    return f"((2 * sum({v}) + count({v})) // nullif(2 * count({v}), 0)) / {float(scale)}"


MART_NATIONAL_SUMMARY_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB})
SELECT income_tier, acs_year, count(*) AS cbg_count,
  {_mean_duckdb('median_hh_income', 1)} AS avg_median_income,
  CAST(sum(hh_total) AS BIGINT) AS total_households,
  {_mean_duckdb('unemployment_rate_pct', 100)} AS avg_unemployment_pct,
  CAST(sum(unemployed) AS BIGINT) AS total_unemployed,
  {_mean_duckdb('rent_burden_rate_pct', 100)} AS avg_rent_burden_pct,
  CAST(sum(rent_burdened_30_plus) AS BIGINT) AS total_rent_burdened_hh,
  CAST(sum(rent_severely_burdened) AS BIGINT) AS total_severely_burdened_hh,
  {_mean_duckdb('uninsured_rate_pct', 100)} AS avg_uninsured_pct,
  CAST(sum(uninsured_working_age) AS BIGINT) AS total_uninsured,
  count(*) FILTER (WHERE risk_label = 'High Risk') AS high_risk_cbg_count,
  count(*) FILTER (WHERE risk_label = 'Low Risk') AS low_risk_cbg_count,
  ((2000 * count(*) FILTER (WHERE risk_label = 'High Risk') + count(*)) // (2 * count(*))) / 10.0 AS high_risk_pct,
  {_mean_duckdb('adversity_score', 10)} AS avg_adversity_score
FROM f GROUP BY income_tier, acs_year"""

MART_STATE_SUMMARY_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB})
SELECT state, income_tier, acs_year, count(*) AS cbg_count,
  {_mean_duckdb('median_hh_income', 1)} AS avg_median_income,
  CAST(sum(hh_total) AS BIGINT) AS total_households,
  {_mean_duckdb('unemployment_rate_pct', 100)} AS avg_unemployment_pct,
  CAST(sum(unemployed) AS BIGINT) AS total_unemployed,
  {_mean_duckdb('rent_burden_rate_pct', 100)} AS avg_rent_burden_pct,
  CAST(sum(rent_burdened_30_plus) AS BIGINT) AS total_rent_burdened_hh,
  CAST(sum(rent_severely_burdened) AS BIGINT) AS total_severely_burdened_hh,
  {_mean_duckdb('uninsured_rate_pct', 100)} AS avg_uninsured_pct,
  CAST(sum(uninsured_working_age) AS BIGINT) AS total_uninsured,
  count(*) FILTER (WHERE risk_label = 'High Risk') AS high_risk_cbg_count,
  count(*) FILTER (WHERE risk_label = 'Low Risk') AS low_risk_cbg_count,
  ((2000 * count(*) FILTER (WHERE risk_label = 'High Risk') + count(*)) // (2 * count(*))) / 10.0 AS high_risk_pct,
  {_mean_duckdb('adversity_score', 10)} AS avg_adversity_score
FROM f GROUP BY state, income_tier, acs_year"""

POVERTY_BY_BRACKET_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB}),
p AS (SELECT * FROM ({POVERTY_DUCKDB}) QUALIFY row_number() OVER (PARTITION BY census_block_group, acs_year
  ORDER BY poverty_universe DESC NULLS LAST, below_poverty DESC NULLS LAST) = 1)
SELECT f.income_tier, f.acs_year, count(*) AS cbg_count, count(p.poverty_rate_pct) AS cbg_with_poverty_data,
  {_mean_duckdb('p.poverty_rate_pct', 100)} AS avg_poverty_rate_pct,
  CAST(sum(p.poverty_universe) AS BIGINT) AS total_poverty_universe,
  CAST(sum(p.below_poverty) AS BIGINT) AS total_below_poverty,
  ((20000 * sum(p.below_poverty) + sum(p.poverty_universe))
    // (2 * nullif(sum(p.poverty_universe), 0))) / 100.0 AS poverty_share_pct
FROM f LEFT JOIN p ON f.census_block_group = p.census_block_group AND f.acs_year = p.acs_year
GROUP BY f.income_tier, f.acs_year"""

LABOR_BY_BRACKET_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB})
SELECT income_tier, acs_year, count(*) AS cbg_count,
  {_mean_duckdb('unemployment_rate_pct', 100)} AS avg_unemployment_pct,
  CAST(sum(labor_force) AS BIGINT) AS total_labor_force, CAST(sum(unemployed) AS BIGINT) AS total_unemployed
FROM f GROUP BY income_tier, acs_year"""

HOUSING_BY_BRACKET_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB})
SELECT income_tier, acs_year, count(*) AS cbg_count,
  {_mean_duckdb('rent_burden_rate_pct', 100)} AS avg_rent_burden_pct,
  CAST(sum(renter_hh_total) AS BIGINT) AS total_renter_hh,
  CAST(sum(rent_burdened_30_plus) AS BIGINT) AS total_rent_burdened_hh,
  CAST(sum(rent_severely_burdened) AS BIGINT) AS total_severely_burdened_hh
FROM f GROUP BY income_tier, acs_year"""

HEALTH_BY_BRACKET_DUCKDB = f"""WITH f AS ({MART_BLOCK_GROUP_FACT_DUCKDB})
SELECT income_tier, acs_year, count(*) AS cbg_count,
  {_mean_duckdb('uninsured_rate_pct', 100)} AS avg_uninsured_pct,
  CAST(sum(uninsured_working_age) AS BIGINT) AS total_uninsured
FROM f GROUP BY income_tier, acs_year"""
