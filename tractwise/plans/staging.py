"""The staging layer: three SQL views over the raw survey tables.

* ``stg_income_brackets``: households in four income bands and an income tier
  per inhabited block group and year.
* ``stg_labor_housing``: employment joined to housing, with the unemployment
  and rent burden rates.
* ``stg_health_geo``: the uninsured rate with state, county and centroid.

Views are unmaterialised: Catalyst inlines them into whatever reads them, so
only the columns a consumer needs are scanned and row filters reach Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ..functions import null_safe_sum, q, rate_pct, tier_label
from ..operators.relational import county_key_sql, fits_broadcast, per_year_sql, stack_vintages_sql
from ..sources import SourceTables, publish_view
from ..spec import (
    CENTROID_TABLE,
    COUNTY_TABLE,
    DEFAULT_SPEC,
    HEALTH_CELLS,
    INCOME_CELLS,
    KEY,
    LABOR_CELLS,
    OUT_KEY,
    POVERTY_CELLS,
    RENT_CELLS,
    STAGING_DB,
    YEAR,
    CensusSpec,
    subject_table,
)

INCOME_VIEW = "stg_income_brackets"
LABOR_HOUSING_VIEW = "stg_labor_housing"
HEALTH_GEO_VIEW = "stg_health_geo"


def income_brackets_sql(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, more: Mapping[str, str] | None = None) -> str:
    """Bands count a missing bracket as 0; a missing median takes the last tier;
    block groups without households are dropped. ``more`` names further columns, as SQL
    over the cells of the same row."""
    median, households = q(INCOME_CELLS["median_hh_income"]), q(INCOME_CELLS["hh_total"])
    bands = ",\n  ".join(f"{null_safe_sum(cells)} AS {q(name)}" for name, cells in spec.income_bands)
    select = (
        f"{q(KEY)} AS {q(OUT_KEY)}, {median} AS median_hh_income, {households} AS hh_total,\n  {bands},\n"
        f"  {tier_label(median, spec.tier_cuts, spec.tier_labels)} AS income_tier" + _more(more)
    )
    stacked = stack_vintages_sql(
        {y: (select, sources.relation(subject_table("b19", y)), f"{households} > 0") for y in spec.years}
    )
    band_cols = ", ".join(q(name) for name, _ in spec.income_bands)
    return (
        f"SELECT {q(OUT_KEY)}, {q(YEAR)}, median_hh_income, hh_total, {band_cols}, income_tier{''.join(f', {q(c)}' for c in more or ())}\n"
        f"FROM (\n{stacked}\n)"
    )


def _more(columns: Mapping[str, str] | None) -> str:
    """Further select items, as SQL over a source row's cells."""
    return "".join(f", {expr} AS {q(name)}" for name, expr in (columns or {}).items())


def labor_housing_sql(
    sources: SourceTables,
    spec: CensusSpec = DEFAULT_SPEC,
    more_housing: Mapping[str, str] | None = None,
    more_labor: Mapping[str, str] | None = None,
) -> str:
    """Employment rows with a population 16+ above 0, each paired with every
    housing row of the same block group and year. ``more_housing`` and ``more_labor``
    name further columns, as SQL over the cells of the same source row."""
    pop, lf, unemp = (q(LABOR_CELLS[k]) for k in ("pop_16_and_over", "labor_force", "unemployed"))
    labor_select = f"{q(KEY)} AS {q(OUT_KEY)}, {pop} AS pop_16_and_over, {lf} AS labor_force, {unemp} AS unemployed" + _more(more_labor)
    labor = stack_vintages_sql(
        {y: (labor_select, sources.relation(subject_table("b23", y)), f"{pop} > 0") for y in spec.years}
    )
    renters = q(RENT_CELLS["renter_hh_total"])
    housing_select = (
        f"{q(KEY)} AS {q(OUT_KEY)}, {renters} AS renter_hh_total,"
        f" {null_safe_sum(RENT_CELLS['burdened_cells'])} AS rent_burdened_30_plus,"
        f" {null_safe_sum([RENT_CELLS['severe_cell']])} AS rent_severely_burdened"
        + _more(more_housing)
    )
    housing = stack_vintages_sql(
        {y: (housing_select, sources.relation(subject_table("b25", y)), None) for y in spec.years}
    )
    return f"""SELECT l.{q(OUT_KEY)}, l.{q(YEAR)}, l.pop_16_and_over, l.labor_force, l.unemployed,
  CAST({rate_pct('l.unemployed', 'l.labor_force')} AS DOUBLE) AS unemployment_rate_pct,
  h.renter_hh_total, h.rent_burdened_30_plus, h.rent_severely_burdened,
  CAST({rate_pct('h.rent_burdened_30_plus', 'h.renter_hh_total')} AS DOUBLE) AS rent_burden_rate_pct{"".join(f", h.{q(c)}" for c in more_housing or ())}{"".join(f", l.{q(c)}" for c in more_labor or ())}
FROM (
{labor}
) l
JOIN (
{housing}
) h
ON l.{q(OUT_KEY)} = h.{q(OUT_KEY)} AND l.{q(YEAR)} = h.{q(YEAR)}"""


def health_sql(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, more: Mapping[str, str] | None = None) -> str:
    """Stacked insurance rows with a universe above 0, before any lookup; ``more``
    names further columns, as SQL over the cells of the same row."""
    universe = q(HEALTH_CELLS["insurance_universe"])
    select = (
        f"{q(KEY)} AS {q(OUT_KEY)}, {universe} AS insurance_universe,"
        f" {null_safe_sum(HEALTH_CELLS['uninsured_cells'])} AS uninsured_working_age" + _more(more)
    )
    return stack_vintages_sql(
        {y: (select, sources.relation(subject_table("b27", y)), f"{universe} > 0") for y in spec.years}
    )


def counties_sql(sources: SourceTables) -> str:
    key = county_key_sql("`STATE_FIPS`", "`COUNTY_FIPS`")
    return f"SELECT `STATE` AS state, `COUNTY` AS county, {key} AS county_key FROM {sources.relation(COUNTY_TABLE)}"


def centroids_sql(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> str:
    select = f"{q(KEY)} AS {q(OUT_KEY)}, `LATITUDE` AS latitude, `LONGITUDE` AS longitude"
    return per_year_sql(select, sources.relation(CENTROID_TABLE), spec.years)


def health_geo_sql(
    sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, broadcast_counties: bool | None = None, more: Mapping[str, str] | None = None
) -> str:
    """Insurance rows matched to every county row whose padded state code and
    stored county code equal the key's first 5 characters, and to the
    centroid of the same block group (one geography serves every year).

    The county table is a fixed-size dimension: when its row count is within
    the broadcast bound it is shipped to every task, so insurance rows are
    never shuffled on the skewed county key. The centroid table grows with
    the data and is joined by shuffle on (block group, year).
    """
    if broadcast_counties is None:
        broadcast_counties = fits_broadcast(sources.read(COUNTY_TABLE))
    hint = "/*+ BROADCAST(c) */ " if broadcast_counties else ""
    return f"""SELECT {hint}b.{q(OUT_KEY)}, b.{q(YEAR)}, b.insurance_universe, b.uninsured_working_age,
  CAST({rate_pct('b.uninsured_working_age', 'b.insurance_universe')} AS DOUBLE) AS uninsured_rate_pct,
  c.state, c.county, g.latitude, g.longitude{"".join(f", b.{q(c)}" for c in more or ())}
FROM (
{health_sql(sources, spec, more)}
) b
JOIN ({counties_sql(sources)}) c
  ON substring(b.{q(OUT_KEY)}, 1, 5) = c.county_key
JOIN ({centroids_sql(sources, spec)}) g
  ON b.{q(OUT_KEY)} = g.{q(OUT_KEY)} AND b.{q(YEAR)} = g.{q(YEAR)}"""


def stg_income_brackets(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> DataFrame:
    """Publish and return the income view."""
    return publish_view(sources.spark, namespace, INCOME_VIEW, income_brackets_sql(sources, spec))


def stg_labor_housing(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> DataFrame:
    """Publish and return the labor and housing view."""
    return publish_view(sources.spark, namespace, LABOR_HOUSING_VIEW, labor_housing_sql(sources, spec))


def stg_health_geo(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> DataFrame:
    """Publish and return the health and geography view."""
    return publish_view(sources.spark, namespace, HEALTH_GEO_VIEW, health_geo_sql(sources, spec))


def publish_staging(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC, namespace: str = STAGING_DB) -> dict[str, DataFrame]:
    """Publish all three staging views; returns them by name."""
    return {
        INCOME_VIEW: stg_income_brackets(sources, spec, namespace),
        LABOR_HOUSING_VIEW: stg_labor_housing(sources, spec, namespace),
        HEALTH_GEO_VIEW: stg_health_geo(sources, spec, namespace),
    }


# DuckDB statements of the three views over the raw tables, used by the tests
# as a second engine's answer. Rates are exact integers in hundredths,
# (20000 * n + d) // (2 * d), which is half-up for n >= 0 and d > 0.
_INCOME_BRANCH_DUCKDB = """SELECT CENSUS_BLOCK_GROUP AS census_block_group, {year} AS acs_year,
  B19013e1 AS median_hh_income, B19001e1 AS hh_total,
  coalesce(B19001e2, 0) + coalesce(B19001e3, 0) + coalesce(B19001e4, 0) + coalesce(B19001e5, 0) AS hh_under_25k,
  coalesce(B19001e6, 0) + coalesce(B19001e7, 0) + coalesce(B19001e8, 0) + coalesce(B19001e9, 0)
    + coalesce(B19001e10, 0) AS hh_25k_to_50k,
  coalesce(B19001e11, 0) + coalesce(B19001e12, 0) + coalesce(B19001e13, 0) AS hh_50k_to_100k,
  coalesce(B19001e14, 0) + coalesce(B19001e15, 0) + coalesce(B19001e16, 0) + coalesce(B19001e17, 0) AS hh_over_100k,
  CASE WHEN B19013e1 < 25000 THEN 'Tier 1: Under $25k'
       WHEN B19013e1 < 50000 THEN 'Tier 2: $25k-$50k'
       WHEN B19013e1 < 100000 THEN 'Tier 3: $50k-$100k'
       ELSE 'Tier 4: $100k+' END AS income_tier
FROM cbg_b19_{year} WHERE B19001e1 > 0"""

STG_INCOME_BRACKETS_DUCKDB = "\nUNION ALL\n".join(_INCOME_BRANCH_DUCKDB.format(year=y) for y in (2019, 2020))

STG_LABOR_HOUSING_DUCKDB = """WITH labor AS (
  SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS acs_year, B23025e1 AS pop, B23025e2 AS lf, B23025e5 AS un
  FROM cbg_b23_2019 WHERE B23025e1 > 0
  UNION ALL
  SELECT CENSUS_BLOCK_GROUP, 2020, B23025e1, B23025e2, B23025e5 FROM cbg_b23_2020 WHERE B23025e1 > 0
), housing AS (
  SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS acs_year, B25070e1 AS renters,
         coalesce(B25070e9, 0) + coalesce(B25070e10, 0) AS burdened, coalesce(B25070e10, 0) AS severe
  FROM cbg_b25_2019
  UNION ALL
  SELECT CENSUS_BLOCK_GROUP, 2020, B25070e1, coalesce(B25070e9, 0) + coalesce(B25070e10, 0), coalesce(B25070e10, 0)
  FROM cbg_b25_2020
)
SELECT l.cbg AS census_block_group, l.acs_year, l.pop AS pop_16_and_over, l.lf AS labor_force, l.un AS unemployed,
  (CASE WHEN l.lf <> 0 THEN (20000 * l.un + l.lf) // (2 * l.lf) END) / 100.0 AS unemployment_rate_pct,
  h.renters AS renter_hh_total, h.burdened AS rent_burdened_30_plus, h.severe AS rent_severely_burdened,
  (CASE WHEN h.renters <> 0 THEN (20000 * h.burdened + h.renters) // (2 * h.renters) END) / 100.0
    AS rent_burden_rate_pct
FROM labor l JOIN housing h ON l.cbg = h.cbg AND l.acs_year = h.acs_year"""

STG_HEALTH_GEO_DUCKDB = """WITH insured AS (
  SELECT CENSUS_BLOCK_GROUP AS cbg, 2019 AS acs_year, B27010e1 AS universe,
         coalesce(B27010e17, 0) + coalesce(B27010e33, 0) AS uninsured
  FROM cbg_b27_2019 WHERE B27010e1 > 0
  UNION ALL
  SELECT CENSUS_BLOCK_GROUP, 2020, B27010e1, coalesce(B27010e17, 0) + coalesce(B27010e33, 0)
  FROM cbg_b27_2020 WHERE B27010e1 > 0
), counties AS (
  SELECT STATE, COUNTY, lpad(STATE_FIPS, 2, '0') || COUNTY_FIPS AS county_key FROM cbg_fips_codes
)
SELECT b.cbg AS census_block_group, b.acs_year, b.universe AS insurance_universe,
  b.uninsured AS uninsured_working_age,
  ((20000 * b.uninsured + b.universe) // (2 * b.universe)) / 100.0 AS uninsured_rate_pct,
  c.STATE AS state, c.COUNTY AS county, g.LATITUDE AS latitude, g.LONGITUDE AS longitude
FROM insured b
JOIN counties c ON substr(b.cbg, 1, 5) = c.county_key
JOIN cbg_geographic_data g ON g.CENSUS_BLOCK_GROUP = b.cbg"""


def poverty_sql(sources: SourceTables, spec: CensusSpec = DEFAULT_SPEC) -> str:
    """Both years' poverty tables stacked: the people whose poverty status is
    known, those below the poverty line, and their exact share in %.

    The model's build does not read these tables; the poverty mart joins them
    to the fact. Repeated block groups are kept, as in the other subjects.
    """
    universe, below = q(POVERTY_CELLS["poverty_universe"]), q(POVERTY_CELLS["below_poverty"])
    select = f"{q(KEY)} AS {q(OUT_KEY)}, {universe} AS poverty_universe, {below} AS below_poverty"
    stacked = stack_vintages_sql({y: (select, sources.relation(subject_table("b17", y)), None) for y in spec.years})
    return f"""SELECT {q(OUT_KEY)}, {q(YEAR)}, poverty_universe, below_poverty,
  CAST({rate_pct('below_poverty', 'poverty_universe')} AS DOUBLE) AS poverty_rate_pct
FROM (
{stacked}
)"""


# DuckDB statement of the stacked poverty rows, used by the poverty mart's
# oracle; rates in hundredths are (20000 n + d) // (2 d).
POVERTY_DUCKDB = """SELECT CENSUS_BLOCK_GROUP AS census_block_group, acs_year,
  B17001e1 AS poverty_universe, B17001e2 AS below_poverty,
  ((20000 * B17001e2 + B17001e1) // (2 * nullif(B17001e1, 0))) / 100.0 AS poverty_rate_pct
FROM (
  SELECT CENSUS_BLOCK_GROUP, B17001e1, B17001e2, 2019 AS acs_year FROM cbg_b17_2019
  UNION ALL
  SELECT CENSUS_BLOCK_GROUP, B17001e1, B17001e2, 2020 AS acs_year FROM cbg_b17_2020
)"""
