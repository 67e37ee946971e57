"""How certain a risk label is, given the survey's margins of error.

Every published cell has a margin. A rate's margin follows from those of its cells by the
survey's rule for proportions: the part that numerator and denominator share is taken off,
unless that leaves less than nothing, in which case it is added, as for a ratio of two
unrelated numbers. Which case holds is decided on whole numbers, not on rounded ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..functions import q, weighted_terms
from ..sources import SourceTables
from ..spec import DEFAULT_SPEC, HEALTH_CELLS, LABOR_CELLS, OUT_KEY, RENT_CELLS, YEAR, CensusSpec
from .marts import scored_fact_sql
from .staging import STG_INCOME_BRACKETS_DUCKDB, health_geo_sql, income_brackets_sql, labor_housing_sql

#: Margin columns with the rate that each belongs to.
MARGINS = {"unemployment_margin": "unemployment_rate_pct", "rent_burden_margin": "rent_burden_rate_pct", "uninsured_margin": "uninsured_rate_pct"}


def margin_of(cell: str) -> str:
    """The margin column of an estimate, e.g. ``B23025m5`` of ``B23025e5``."""
    series, _, number = cell.rpartition("e")
    return f"{series}m{number}"


def share_margin(part: str, whole: str, part_squares: str, whole_squares: str) -> str:
    """The margin of ``100 * part / whole`` in percentage points, as SQL, from the summed
    squares of the margins behind either; all four are exact whole numbers."""
    own, shared = f"({part_squares}) * ({whole}) * ({whole})", f"({part}) * ({part}) * ({whole_squares})"
    inner = f"CASE WHEN {own} >= {shared} THEN {own} - {shared} ELSE {own} + {shared} END"
    return f"100 * sqrt(CAST({inner} AS DOUBLE)) / CAST(nullif(({whole}) * ({whole}), 0) AS DOUBLE)"


def rate_margin(parts: Sequence[str], whole: str) -> str:
    """The margin of ``100 * sum(parts) / whole`` in percentage points, as SQL over one
    source row; null when the whole is 0 or any cell or margin is missing."""
    exact = lambda c: f"CAST({q(c)} AS DECIMAL(38,0))"
    n, d, m = " + ".join(map(exact, parts)), exact(whole), exact(margin_of(whole))
    variance = " + ".join(f"{exact(margin_of(c))} * {exact(margin_of(c))}" for c in parts)
    return share_margin(n, d, variance, f"{m} * {m}")


def risk_reliability(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> DataFrame:
    """Every fact row with its rates' margins, the score's margin, and whether the
    score is farther from the risk threshold than that.

    Margins are taken on the source rows and travel through the fact's own joins, so a
    repeated row keeps its own.
    """
    labor = {"unemployment_margin": rate_margin([LABOR_CELLS["unemployed"]], LABOR_CELLS["labor_force"])}
    housing = {"rent_burden_margin": rate_margin(RENT_CELLS["burdened_cells"], RENT_CELLS["renter_hh_total"])}
    health = {"uninsured_margin": rate_margin(HEALTH_CELLS["uninsured_cells"], HEALTH_CELLS["insurance_universe"])}
    relations = (income_brackets_sql(sources, spec), labor_housing_sql(sources, spec, housing, labor), health_geo_sql(sources, spec, more=health))
    fact = scored_fact_sql(tuple(f"({sql})" for sql in relations), spec, (*labor, *housing), tuple(health))
    coefficients, denominator = weighted_terms(spec.score_terms)
    weight = {rate: a / denominator for rate, a in coefficients}
    squares = " + ".join(f"pow({weight[rate]}D * {margin}, 2)" for margin, rate in MARGINS.items())
    return sources.spark.sql(f"""SELECT {q(OUT_KEY)}, {q(YEAR)}, adversity_score, risk_label, {", ".join(MARGINS)}, score_margin,
  abs(adversity_score - {float(spec.risk_threshold)}D) > score_margin AS certain
FROM (SELECT *, sqrt({squares}) AS score_margin FROM ({fact}))""")


# DuckDB statement of the same result over the raw tables, used by the tests.
_MARGIN_DUCKDB = """100 * sqrt(CASE WHEN {v} * {d} * {d} >= {n} * {n} * {m} * {m} THEN {v} * {d} * {d} - {n} * {n} * {m} * {m}
    ELSE {v} * {d} * {d} + {n} * {n} * {m} * {m} END) / nullif({d} * {d}, 0)"""


def _margin_duckdb(parts: str, whole: str) -> str:
    cell = lambda c: f"CAST({c} AS HUGEINT)"
    parts, m = parts.split(), whole.replace("e", "m")
    v = " + ".join(f"{cell(p.replace('e', 'm'))} * {cell(p.replace('e', 'm'))}" for p in parts)
    return _MARGIN_DUCKDB.format(v=f"({v})", n=f"({' + '.join(map(cell, parts))})", d=cell(whole), m=cell(m))


_INSURED_DUCKDB = "\n  UNION ALL ".join(
    f"SELECT CENSUS_BLOCK_GROUP AS g, {y} AS y, B27010e1 AS universe, coalesce(B27010e17, 0) + coalesce(B27010e33, 0) AS uninsured,"
    f" {_margin_duckdb('B27010e17 B27010e33', 'B27010e1')} AS h FROM cbg_b27_{y} WHERE B27010e1 > 0"
    for y in (2019, 2020)
)
_LABOR_DUCKDB = "\n  UNION ALL ".join(
    f"SELECT CENSUS_BLOCK_GROUP AS g, {y} AS y, B23025e2 AS lf, B23025e5 AS un, {_margin_duckdb('B23025e5', 'B23025e2')} AS u"
    f" FROM cbg_b23_{y} WHERE B23025e1 > 0"
    for y in (2019, 2020)
)
_HOUSING_DUCKDB = "\n  UNION ALL ".join(
    f"SELECT CENSUS_BLOCK_GROUP AS g, {y} AS y, B25070e1 AS renters, coalesce(B25070e9, 0) + coalesce(B25070e10, 0) AS burdened,"
    f" {_margin_duckdb('B25070e9 B25070e10', 'B25070e1')} AS r FROM cbg_b25_{y}"
    for y in (2019, 2020)
)
RISK_RELIABILITY_DUCKDB = f"""WITH i AS ({STG_INCOME_BRACKETS_DUCKDB}), b AS ({_INSURED_DUCKDB}), l AS ({_LABOR_DUCKDB}), o AS ({_HOUSING_DUCKDB}),
c AS (SELECT lpad(STATE_FIPS, 2, '0') || COUNTY_FIPS AS code FROM cbg_fips_codes),
f AS (
  SELECT b.g, b.y, u, r, h, (11000 * coalesce((20000 * un + lf) // (2 * nullif(lf, 0)), 0)
    + 4125 * coalesce((20000 * burdened + renters) // (2 * nullif(renters, 0)), 0)
    + 6800 * coalesce((20000 * uninsured + universe) // (2 * universe), 0) + 50000) // 100000 AS tenths
  FROM i JOIN b ON b.g = i.census_block_group AND b.y = i.acs_year JOIN l USING (g, y) JOIN o USING (g, y)
  JOIN c ON substr(b.g, 1, 5) = code JOIN cbg_geographic_data geo ON geo.CENSUS_BLOCK_GROUP = b.g
  WHERE median_hh_income IS NOT NULL AND hh_total > 50
)
SELECT g AS census_block_group, y AS acs_year, tenths / 10.0 AS adversity_score, CASE WHEN tenths >= 500 THEN 'High Risk' ELSE 'Low Risk' END AS risk_label,
  u AS unemployment_margin, r AS rent_burden_margin, h AS uninsured_margin, sqrt(pow(1.1 * u, 2) + pow(0.4125 * r, 2) + pow(0.68 * h, 2)) AS score_margin,
  abs(tenths / 10.0 - 50) > sqrt(pow(1.1 * u, 2) + pow(0.4125 * r, 2) + pow(0.68 * h, 2)) AS certain
FROM f"""
