"""Report tables computed from the marts.

Each report reads the fact table or the tier summary and returns a small
DataFrame. Work on the fact is a distributed aggregate; work after the
summary touches a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import composite_score, dollars, exact_ratio, percent, q, rate_pct, risk_label, share_pct, tier_label
from ..spec import (
    DEFAULT_SPEC,
    HIGH_RISK,
    LOW_RISK,
    OUT_KEY,
    RISK_THRESHOLD,
    SCORE_TERMS,
    TIER_CUTS,
    TIER_LABELS,
    YEAR,
)
from .marts import MART_BLOCK_GROUP_FACT_DUCKDB, MART_NATIONAL_SUMMARY_DUCKDB
from .staging import STG_INCOME_BRACKETS_DUCKDB

LOWEST_TIER, HIGHEST_TIER = TIER_LABELS[0], TIER_LABELS[-1]


def summary_display(summary: DataFrame) -> DataFrame:
    """The summary as displayed: dollar income, ``%``-suffixed rate columns,
    sorted by year and numeric mean income."""
    return summary.orderBy(YEAR, "avg_median_income").select(
        "income_tier",
        YEAR,
        F.expr(dollars("avg_median_income")).alias("avg_income"),
        F.col("avg_unemployment_pct").alias("unemployed_%"),
        F.col("avg_rent_burden_pct").alias("rent_burden_%"),
        F.col("avg_uninsured_pct").alias("uninsured_%"),
        F.col("avg_adversity_score").alias("adversity_score"),
        F.col("high_risk_pct").alias("high_risk_%"),
    )


YEAR_COMPARISON_MEASURES = (
    ("avg_median_income", "avg_median_income"),
    ("unemployment", "avg_unemployment_pct"),
    ("rent_burden", "avg_rent_burden_pct"),
    ("uninsured", "avg_uninsured_pct"),
    ("adversity", "avg_adversity_score"),
    ("cbg_count", "cbg_count"),
)


def year_comparison(summary: DataFrame, years: Sequence[int] = DEFAULT_SPEC.years) -> DataFrame:
    """One row per income tier with each year's measures side by side."""
    aggs = [
        F.max(F.when(F.col(YEAR) == int(y), F.col(source))).alias(f"{name}_{int(y)}")
        for name, source in YEAR_COMPARISON_MEASURES
        for y in years
    ]
    chosen = summary.where(F.col(YEAR).isin([int(y) for y in years]))
    return chosen.groupBy("income_tier").agg(*aggs).orderBy("income_tier")


DISPARITY_METRICS = (
    ("unemployment", "avg_unemployment_pct"),
    ("rent_burden", "avg_rent_burden_pct"),
    ("uninsured", "avg_uninsured_pct"),
    ("adversity_score", "avg_adversity_score"),
)


def tier_disparity(summary: DataFrame, low: str = LOWEST_TIER, high: str = HIGHEST_TIER) -> DataFrame:
    """Each measure for the lowest and highest income tier per year, and their
    ratio to 1 place (null when either is missing or the high tier's is 0)."""
    stack_args = ", ".join(f"'{metric}', CAST({q(col)} AS DOUBLE)" for metric, col in DISPARITY_METRICS)
    long = summary.select(
        YEAR, "income_tier", F.expr(f"stack({len(DISPARITY_METRICS)}, {stack_args}) AS (metric, value)")
    )
    per_year = (
        long.where(F.col("income_tier").isin(low, high))
        .groupBy(YEAR, "metric")
        .agg(
            F.max(F.when(F.col("income_tier") == low, F.col("value"))).alias("tier1_value"),
            F.max(F.when(F.col("income_tier") == high, F.col("value"))).alias("tier4_value"),
        )
    )
    full = long.select(YEAR, "metric").distinct().join(per_year, [YEAR, "metric"], "left")
    return full.select(
        YEAR,
        "metric",
        "tier1_value",
        "tier4_value",
        F.expr(f"CAST({exact_ratio('tier1_value', 'tier4_value', 1)} AS DOUBLE)").alias("ratio"),
    ).orderBy(YEAR, "metric")


def high_risk_growth(fact: DataFrame) -> DataFrame:
    """Rows and high-risk rows per year, and the whole-percent change in the
    high-risk count from the closest earlier year present."""
    per_year = fact.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("risk_label") == HIGH_RISK).alias("high_risk_count"),
    )
    # One row per year: the window sees a few rows after the aggregate.
    previous = F.lag("high_risk_count").over(Window.orderBy(YEAR))
    return (
        per_year.withColumn("previous", previous)
        .select(
            YEAR,
            "total_rows",
            "high_risk_count",
            F.expr(f"CAST({rate_pct('high_risk_count - previous', 'previous', 0)} AS INT)").alias("pct_change"),
        )
        .orderBy(YEAR)
    )


def baseline_table(summary: DataFrame, year: int = 2019) -> DataFrame:
    """One year's tier table with dollar and percent strings."""
    return (
        summary.where(F.col(YEAR) == int(year))
        .select(
            "income_tier",
            F.expr(dollars("avg_median_income")).alias("avg_income"),
            F.expr(percent("avg_unemployment_pct")).alias("unemployment"),
            F.expr(percent("avg_rent_burden_pct")).alias("rent_burden"),
            F.expr(percent("avg_uninsured_pct")).alias("uninsured"),
            F.col("avg_adversity_score").alias("adversity_score"),
            "cbg_count",
        )
        .orderBy("income_tier")
    )


def coverage_summary(fact: DataFrame) -> DataFrame:
    """Rows, distinct states, first and last year and the high-risk share."""
    high = f"COUNT_IF(risk_label = '{HIGH_RISK}')"
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("state").alias("state_count"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
        F.expr(high).alias("high_risk_rows"),
        F.expr(f"CAST({share_pct(high, 'COUNT(1)', 1)} AS DOUBLE)").alias("high_risk_pct"),
    )


ABSENT = "Absent"


def risk_transitions(fact: DataFrame, years: Sequence[int] = DEFAULT_SPEC.years) -> DataFrame:
    """Block groups counted by their label in the first year against the
    second; a block group is high risk in a year if any of its rows is, and
    absent if it has no row that year.

    The per-block-group step is a map-side-combined aggregate, so repeated
    keys shrink before the shuffle.
    """
    first, second = (int(y) for y in years)
    flags = fact.groupBy(OUT_KEY).agg(
        *[
            F.max(F.when(F.col(YEAR) == y, (F.col("risk_label") == HIGH_RISK).cast("int"))).alias(f"h{y}")
            for y in (first, second)
        ]
    )

    def label(y: int):
        h = F.col(f"h{y}")
        return F.when(h.isNull(), ABSENT).when(h == 1, HIGH_RISK).otherwise(LOW_RISK)

    return (
        flags.select(label(first).alias(f"label_{first}"), label(second).alias(f"label_{second}"))
        .groupBy(f"label_{first}", f"label_{second}")
        .agg(F.count(F.lit(1)).alias("cbg_count"))
        .orderBy(f"label_{first}", f"label_{second}")
    )


def custom_weight_scores(fact: DataFrame, terms=SCORE_TERMS, threshold=RISK_THRESHOLD) -> DataFrame:
    """Re-score every fact row with chosen maxima, weights and threshold."""
    score = composite_score(terms)
    return fact.select(OUT_KEY, YEAR, F.expr(score).alias("score_exact")).select(
        OUT_KEY,
        YEAR,
        F.col("score_exact").cast("double").alias("score"),
        F.expr(risk_label("score_exact", threshold)).alias("label"),
    )


def custom_income_tiers(income: DataFrame, cuts=TIER_CUTS, labels=TIER_LABELS) -> DataFrame:
    """Re-band staged rows into tiers with chosen cut points and labels."""
    return income.select(
        OUT_KEY, YEAR, "median_hh_income", F.expr(tier_label("median_hh_income", cuts, labels)).alias("tier")
    )


# DuckDB statements of the reports over the raw tables, used by the tests.
_SUMMARY = f"({MART_NATIONAL_SUMMARY_DUCKDB})"
_FACT = f"({MART_BLOCK_GROUP_FACT_DUCKDB})"

YEAR_COMPARISON_DUCKDB = f"""SELECT income_tier,
  max(avg_median_income) FILTER (WHERE acs_year = 2019) AS avg_median_income_2019,
  max(avg_median_income) FILTER (WHERE acs_year = 2020) AS avg_median_income_2020,
  max(avg_unemployment_pct) FILTER (WHERE acs_year = 2019) AS unemployment_2019,
  max(avg_unemployment_pct) FILTER (WHERE acs_year = 2020) AS unemployment_2020,
  max(avg_rent_burden_pct) FILTER (WHERE acs_year = 2019) AS rent_burden_2019,
  max(avg_rent_burden_pct) FILTER (WHERE acs_year = 2020) AS rent_burden_2020,
  max(avg_uninsured_pct) FILTER (WHERE acs_year = 2019) AS uninsured_2019,
  max(avg_uninsured_pct) FILTER (WHERE acs_year = 2020) AS uninsured_2020,
  max(avg_adversity_score) FILTER (WHERE acs_year = 2019) AS adversity_2019,
  max(avg_adversity_score) FILTER (WHERE acs_year = 2020) AS adversity_2020,
  max(cbg_count) FILTER (WHERE acs_year = 2019) AS cbg_count_2019,
  max(cbg_count) FILTER (WHERE acs_year = 2020) AS cbg_count_2020
FROM {_SUMMARY} GROUP BY income_tier ORDER BY income_tier"""

TIER_DISPARITY_DUCKDB = f"""WITH long AS (
  SELECT acs_year, income_tier, 'unemployment' AS metric, avg_unemployment_pct AS value FROM {_SUMMARY}
  UNION ALL SELECT acs_year, income_tier, 'rent_burden', avg_rent_burden_pct FROM {_SUMMARY}
  UNION ALL SELECT acs_year, income_tier, 'uninsured', avg_uninsured_pct FROM {_SUMMARY}
  UNION ALL SELECT acs_year, income_tier, 'adversity_score', avg_adversity_score FROM {_SUMMARY}
), pair AS (
  SELECT acs_year, metric,
    max(value) FILTER (WHERE income_tier = 'Tier 1: Under $25k') AS tier1_value,
    max(value) FILTER (WHERE income_tier = 'Tier 4: $100k+') AS tier4_value
  FROM long GROUP BY acs_year, metric
)
SELECT acs_year, metric, tier1_value, tier4_value,
  CASE WHEN tier4_value <> 0 THEN
    ((20 * CAST(round(tier1_value * 100) AS BIGINT) + CAST(round(tier4_value * 100) AS BIGINT))
      // (2 * CAST(round(tier4_value * 100) AS BIGINT))) / 10.0 END AS ratio
FROM pair ORDER BY acs_year, metric"""

HIGH_RISK_GROWTH_DUCKDB = f"""WITH y AS (
  SELECT acs_year, count(*) AS total_rows, count(*) FILTER (WHERE risk_label = 'High Risk') AS high_risk_count
  FROM {_FACT} GROUP BY acs_year
), p AS (
  SELECT *, lag(high_risk_count) OVER (ORDER BY acs_year) AS prev FROM y
)
SELECT acs_year, total_rows, high_risk_count,
  CAST(CASE WHEN prev > 0 THEN sign(high_risk_count - prev)
       * ((200 * abs(high_risk_count - prev) + prev) // (2 * prev)) END AS INTEGER) AS pct_change
FROM p ORDER BY acs_year"""

BASELINE_TABLE_DUCKDB = f"""SELECT income_tier,
  '$' || format('{{:,}}', CAST(avg_median_income AS BIGINT)) AS avg_income,
  printf('%.2f%%', avg_unemployment_pct) AS unemployment,
  printf('%.2f%%', avg_rent_burden_pct) AS rent_burden,
  printf('%.2f%%', avg_uninsured_pct) AS uninsured,
  avg_adversity_score AS adversity_score, cbg_count
FROM {_SUMMARY} WHERE acs_year = 2019 ORDER BY income_tier"""

COVERAGE_SUMMARY_DUCKDB = f"""SELECT count(*) AS total_rows, count(DISTINCT state) AS state_count,
  min(acs_year) AS first_year, max(acs_year) AS last_year,
  count(*) FILTER (WHERE risk_label = 'High Risk') AS high_risk_rows,
  CASE WHEN count(*) > 0 THEN
    ((2000 * count(*) FILTER (WHERE risk_label = 'High Risk') + count(*)) // (2 * count(*))) / 10.0 END AS high_risk_pct
FROM {_FACT}"""

RISK_TRANSITIONS_DUCKDB = f"""WITH per_cbg AS (
  SELECT census_block_group,
    max(CASE WHEN risk_label = 'High Risk' THEN 1 ELSE 0 END) FILTER (WHERE acs_year = 2019) AS h2019,
    max(CASE WHEN risk_label = 'High Risk' THEN 1 ELSE 0 END) FILTER (WHERE acs_year = 2020) AS h2020
  FROM {_FACT} GROUP BY census_block_group
)
SELECT CASE WHEN h2019 IS NULL THEN 'Absent' WHEN h2019 = 1 THEN 'High Risk' ELSE 'Low Risk' END AS label_2019,
  CASE WHEN h2020 IS NULL THEN 'Absent' WHEN h2020 = 1 THEN 'High Risk' ELSE 'Low Risk' END AS label_2020,
  count(*) AS cbg_count
FROM per_cbg GROUP BY ALL ORDER BY label_2019, label_2020"""

CUSTOM_WEIGHT_SCORES_DUCKDB = f"""SELECT census_block_group, acs_year, adversity_score AS score, risk_label AS label
FROM {_FACT}"""

CUSTOM_INCOME_TIERS_DUCKDB = f"""SELECT census_block_group, acs_year, median_hh_income, income_tier AS tier
FROM ({STG_INCOME_BRACKETS_DUCKDB})"""

SUMMARY_DISPLAY_DUCKDB = f"""SELECT income_tier, acs_year,
  '$' || format('{{:,}}', CAST(avg_median_income AS BIGINT)) AS avg_income,
  avg_unemployment_pct, avg_rent_burden_pct, avg_uninsured_pct, avg_adversity_score, high_risk_pct
FROM {_SUMMARY} ORDER BY acs_year, avg_median_income"""
