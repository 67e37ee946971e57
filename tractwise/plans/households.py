"""Household measures beside the adversity model: owners' housing costs and
income inequality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import null_safe_sum, q, rate_pct
from ..operators.frames import group_means, group_totals
from ..operators.relational import stack_vintages_sql
from ..sources import SourceTables
from ..spec import (
    BRACKET_INCOMES,
    DEFAULT_SPEC,
    INCOME_CELLS,
    KEY,
    OUT_KEY,
    OWNER_CELLS,
    TOP_BRACKET_INCOME,
    YEAR,
    CensusSpec,
    subject_table,
)
from .marts import _mean_duckdb, joined_sql, reliable_rows, tier_year_rollup
from .staging import STG_HEALTH_GEO_DUCKDB, STG_INCOME_BRACKETS_DUCKDB, health_geo_sql, income_brackets_sql, labor_housing_sql

OWNER_COLUMNS = ("cbg_count", "total_owner_hh", "total_owner_burdened_hh", "avg_owner_burden_pct")


def owner_cost_burden(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Owner households that spend 30% or more of their income on housing, per
    income tier and year, over the fact's rows.

    The owner cells travel with the rent cells of the same housing row, so a
    repeated source row counts as often as in the fact, and the joins keep the
    fact's exchanges. A missing burdened cell counts as 0.
    """
    owners = {
        "owner_hh_total": q(OWNER_CELLS["owner_hh_total"]),
        "owner_burdened_30_plus": null_safe_sum(OWNER_CELLS["burdened_cells"]),
    }
    relations = (income_brackets_sql(sources, spec), labor_housing_sql(sources, spec, owners), health_geo_sql(sources, spec))
    joined = joined_sql(*(f"({sql})" for sql in relations), more=tuple(owners))
    rows = sources.spark.sql(f"{joined}\nWHERE {reliable_rows(spec)}")
    rate = F.expr(rate_pct("owner_burdened_30_plus", "owner_hh_total")).cast("double")
    measures = [
        F.count(F.lit(1)).alias("cbg_count"),
        *group_totals({"total_owner_hh": "owner_hh_total", "total_owner_burdened_hh": "owner_burdened_30_plus"}),
        *group_means({"avg_owner_burden_pct": ("owner_burden_rate_pct", 2, 2)}),
    ]
    return tier_year_rollup(rows.withColumn("owner_burden_rate_pct", rate), measures, OWNER_COLUMNS)


def income_gini(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, top_income: float = TOP_BRACKET_INCOME) -> DataFrame:
    """The Gini index of household income per block group and year, estimated
    from the sixteen income brackets; null where they hold no household.

    Between two neighbouring incomes, every pair of a household below and one
    above differs by the gap. Summing gap times pairs needs one pass over the
    brackets instead of all pairs of them.
    """
    households = q(INCOME_CELLS["hh_total"])
    cells = [f"B19001e{i}" for i in range(2, 18)]
    select = f"{q(KEY)} AS {q(OUT_KEY)}, " + ", ".join(f"CAST(COALESCE({q(c)}, 0) AS DOUBLE) AS {q(c)}" for c in cells)
    stacked = sources.spark.sql(
        stack_vintages_sql({y: (select, sources.relation(subject_table("b19", y)), f"{households} > 0") for y in spec.years})
    )
    brackets = sorted(zip([*BRACKET_INCOMES, top_income], cells))
    total = sum((F.col(c) for _, c in brackets), F.lit(0.0))
    income = sum((F.col(c) * float(x) for x, c in brackets), F.lit(0.0))
    below, differences = F.lit(0.0), F.lit(0.0)
    for (x, cell), (following, _) in zip(brackets, brackets[1:]):
        below = below + F.col(cell)
        differences = differences + below * (F.col("households") - below) * float(following - x)
    measured = stacked.withColumn("households", total).withColumn("income", income)
    gini = F.when(F.col("households") > 0, differences / (F.col("households") * F.col("income")))
    return measured.select(OUT_KEY, YEAR, gini.alias("gini"))


# DuckDB statement of the owners' costs; it joins the tables anew.
OWNER_COST_BURDEN_DUCKDB = f"""WITH i AS ({STG_INCOME_BRACKETS_DUCKDB}), h AS ({STG_HEALTH_GEO_DUCKDB}),
l AS (SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS y FROM cbg_b23_2019 WHERE B23025e1 > 0
  UNION ALL SELECT CENSUS_BLOCK_GROUP, 2020 FROM cbg_b23_2020 WHERE B23025e1 > 0),
o AS (SELECT cbg, y, owners, burdened, ((20000 * burdened + owners) // (2 * nullif(owners, 0))) / 100.0 AS rate FROM (
  SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS y, B25091e1 AS owners, coalesce(B25091e9, 0) + coalesce(B25091e10, 0) AS burdened
  FROM cbg_b25_2019
  UNION ALL
  SELECT CENSUS_BLOCK_GROUP, 2020, B25091e1, coalesce(B25091e9, 0) + coalesce(B25091e10, 0) FROM cbg_b25_2020))
SELECT i.income_tier, i.acs_year, count(*) AS cbg_count, CAST(sum(owners) AS BIGINT) AS total_owner_hh,
  CAST(sum(burdened) AS BIGINT) AS total_owner_burdened_hh, {_mean_duckdb('rate', 100)} AS avg_owner_burden_pct
FROM i JOIN l ON l.cbg = i.census_block_group AND l.y = i.acs_year JOIN o ON o.cbg = l.cbg AND o.y = l.y
JOIN h ON h.census_block_group = l.cbg AND h.acs_year = l.y
WHERE i.median_hh_income IS NOT NULL AND i.hh_total > 50 GROUP BY i.income_tier, i.acs_year"""
