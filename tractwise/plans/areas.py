"""Measures of whole areas: tracts, counties, states and the nation.

Rates of an area are pooled: its counts are added up before they are divided, so large
block groups weigh more. All jobs read the cleaned fact, in which no block group repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import q, rate_pct
from ..operators.ranking import positions
from ..session import checkpoint
from ..spec import BRACKET_FLOORS, HEALTH_CELLS, HIGH_RISK, LABOR_CELLS, OUT_KEY, RENT_CELLS, YEAR, YEARS
from .cleaning import CLEAN_SOURCES_DUCKDB
from .marts import MART_BLOCK_GROUP_FACT_DUCKDB
from .reliability import margin_of, share_margin

BRACKETS = tuple(f"B19001e{i}" for i in range(2, 18))
UNIVERSE = HEALTH_CELLS["insurance_universe"]
ROLLUP_CELLS = {"b19": BRACKETS, "b27": (UNIVERSE,)}

#: Levels of the drill-down with the number of key characters that name an area.
LEVELS = {"nation": 0, "state": 2, "county": 5, "tract": 11}

#: Pooled rates: the counts above and below the line.
POOLED = {
    "unemployment_pct": ("unemployed", "labor_force"),
    "rent_burden_pct": ("rent_burdened_30_plus", "renter_hh_total"),
    "uninsured_pct": ("uninsured_working_age", UNIVERSE),
}


def pooled_median(brackets=BRACKETS, floors=BRACKET_FLOORS) -> str:
    """Median income of bracketed households in whole dollars, as SQL: households lie
    evenly within their bracket, and the open top bracket counts as its floor."""
    total = "(" + " + ".join(q(c) for c in brackets) + ")"
    cases, below = [f"WHEN {total} = 0 THEN NULL"], "0"
    for cell, low, high in zip(brackets, floors, floors[1:]):
        c = q(cell)
        inside = f"{low} + ({high - low} * ({total} - 2 * ({below})) + {c}) div nullif(2 * {c}, 0)"
        below = f"{below} + {c}"
        cases.append(f"WHEN 2 * ({below}) >= {total} THEN {inside}")
    return f"CASE {' '.join(cases)} ELSE {floors[-1]} END"


def area_rollup(fact: DataFrame) -> DataFrame:
    """Counts, pooled rates and pooled median income per level, area and year.

    Block groups are added up to tracts first; only tracts are repeated for the levels
    above. A rate leaves out block groups that lack either of its counts.
    """
    known = lambda c, n, d: F.sum(F.when(F.col(n).isNotNull() & F.col(d).isNotNull(), F.col(c)))
    high = F.when(F.col("risk_label") == HIGH_RISK, F.col("hh_total")).otherwise(0)
    tracts = fact.groupBy(F.substring(OUT_KEY, 1, LEVELS["tract"]).alias("tract"), YEAR).agg(
        F.count("*").alias("cbg_count"),
        F.sum("hh_total").alias("households"),
        F.sum(high).alias("high_risk_households"),
        *[known(c, n, d).alias(f"{name}_{part}") for name, (n, d) in POOLED.items() for part, c in (("n", n), ("d", d))],
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in BRACKETS],
    )
    sums = [c for c in tracts.columns if c not in ("tract", YEAR)]
    code = lambda size: F.substring("tract", 1, size) if size else F.lit("US")
    areas = F.array(*[F.struct(F.lit(level).alias("level"), code(size).alias("area_code")) for level, size in LEVELS.items()])
    rolled = tracts.select(F.inline(areas), YEAR, *sums).groupBy("level", "area_code", YEAR).agg(*[F.sum(c).alias(c) for c in sums])
    rates = {name: (f"{name}_n", f"{name}_d") for name in POOLED} | {"high_risk_hh_pct": ("high_risk_households", "households")}
    return rolled.select(
        "level", "area_code", YEAR, "cbg_count", "households",
        *[F.expr(f"CASE WHEN {d} > 0 THEN {rate_pct(n, d)} END").cast("double").alias(name) for name, (n, d) in rates.items()],
        F.expr(pooled_median()).cast("long").alias("median_income"),
    )


#: Rates whose change is tested: the cells added up above the line, and the one below it.
CHANGES = {
    "unemployment": ((LABOR_CELLS["unemployed"],), LABOR_CELLS["labor_force"]),
    "rent_burden": (RENT_CELLS["burdened_cells"], RENT_CELLS["renter_hh_total"]),
    "uninsured": (HEALTH_CELLS["uninsured_cells"], UNIVERSE),
}
CHANGE_CELLS = {
    subject: tuple(name for cell in (*parts, whole) for name in (cell, margin_of(cell)))
    for subject, (parts, whole) in zip(("b23", "b25", "b27"), CHANGES.values())
}


def significant_changes(fact: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Per county and rate, the change between two years and whether it exceeds its margin.

    A rate counts the same block groups in both years: those in the fact with all of the
    rate's cells and margins known. Squared margins add up over block groups.
    """
    square = lambda c: f"{q(margin_of(c))} * {q(margin_of(c))}"
    rates = ", ".join(
        f"named_struct('metric', '{name}', 'n', {' + '.join(map(q, parts))}, 'd', {q(whole)},"
        f" 'v', {' + '.join(map(square, parts))}, 'w', {square(whole)})"
        for name, (parts, whole) in CHANGES.items()
    )
    rows = fact.where(F.col(YEAR).isin(*years)).selectExpr(OUT_KEY, YEAR, f"inline(array({rates}))")
    usable = rows.where("n + d + v + w IS NOT NULL").groupBy(OUT_KEY, "metric")
    sums = [(f"{part}{i}", part, year) for i, year in enumerate(years) for part in "ndvw"]
    both = usable.agg(F.count("*").alias("found"), *[F.sum(F.when(F.col(YEAR) == y, F.col(p))).alias(name) for name, p, y in sums])
    counties = both.where("found = 2").groupBy(F.substring(OUT_KEY, 1, LEVELS["county"]).alias("county_code"), "metric").agg(
        F.count("*").alias("cbg_count"), *[F.sum(name).cast("decimal(38,0)").alias(name) for name, _, _ in sums]
    )
    rate = lambda i: F.expr(f"100 * CAST(n{i} AS DOUBLE) / nullif(CAST(d{i} AS DOUBLE), 0)")
    margins = [share_margin(f"n{i}", f"d{i}", f"v{i}", f"w{i}") for i in (0, 1)]
    names = [f"rate_{y}" for y in years]
    measured = counties.select(
        "county_code", "metric", "cbg_count", rate(0).alias(names[0]), rate(1).alias(names[1]),
        (rate(1) - rate(0)).alias("change"), F.expr(f"sqrt(pow({margins[0]}, 2) + pow({margins[1]}, 2))").alias("change_margin"),
    )
    return measured.withColumn("significant", F.abs("change") > F.col("change_margin"))


def score_validation(fact: DataFrame, poverty: DataFrame) -> DataFrame:
    """Spearman's correlation of the score with measured poverty, per state and nation.

    Equal values share their mean rank. Rows are counted per pair of values first, and
    ranks are found among the distinct values, so neither a frequent value nor the
    nation's many rows meet in one task. Twice the distance from the mean rank is a whole
    number, which keeps all sums exact.
    """
    known = poverty.where("poverty_universe > 0 AND below_poverty IS NOT NULL")
    rate = (F.col("below_poverty") / F.col("poverty_universe")).alias("rate")
    rows = fact.select(OUT_KEY, YEAR, F.col("adversity_score").alias("score")).join(known, [OUT_KEY, YEAR])
    area = F.explode(F.array(F.lit("US"), F.substring(OUT_KEY, 1, LEVELS["state"]))).alias("area_code")
    group = ["area_code", YEAR]
    pairs = checkpoint(rows.select(area, YEAR, "score", rate).groupBy(*group, "score", "rate").agg(F.count("*").alias("n")))
    ranked = pairs.join(pairs.groupBy(*group).agg(F.sum("n").alias("cbg_count")), group)
    for value, scale in (("score", 100), ("rate", 1)):
        values = pairs.groupBy(*group, value).agg(F.sum("n").alias("same")).withColumn("place", F.col(value) / scale)
        before = positions(values, group, [], "place", "before", weight="same")
        ranked = ranked.join(before.select(*group, value, (2 * F.col("before") + F.col("same")).alias(f"{value}_rank")), [*group, value])
    off = lambda value: (F.col(f"{value}_rank") - F.col("cbg_count")).cast("decimal(18,0)")
    product = lambda a, b: F.sum(off(a) * off(b) * F.col("n")).cast("double")
    sums = ranked.groupBy(*group, "cbg_count").agg(
        product("score", "rate").alias("both"), product("score", "score").alias("s"), product("rate", "rate").alias("r")
    )
    correlation = F.col("both") / (F.sqrt("s") * F.sqrt("r"))
    bounded = F.when((F.col("s") > 0) & (F.col("r") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return sums.select(*group, "cbg_count", bounded.alias("rank_correlation"))


# DuckDB statements of the same results over the raw tables, used by the tests.
CLEAN_ROWS_DUCKDB = f"""WITH {CLEAN_SOURCES_DUCKDB},
f AS ({MART_BLOCK_GROUP_FACT_DUCKDB}),
b19 AS (SELECT *, 2019 AS acs_year FROM cbg_b19_2019 UNION ALL BY NAME SELECT *, 2020 AS acs_year FROM cbg_b19_2020),
b17 AS (SELECT *, 2019 AS acs_year FROM cbg_b17_2019 UNION ALL BY NAME SELECT *, 2020 AS acs_year FROM cbg_b17_2020),
b23 AS (SELECT *, 2019 AS acs_year FROM cbg_b23_2019 UNION ALL BY NAME SELECT *, 2020 AS acs_year FROM cbg_b23_2020),
b25 AS (SELECT *, 2019 AS acs_year FROM cbg_b25_2019 UNION ALL BY NAME SELECT *, 2020 AS acs_year FROM cbg_b25_2020),
b27 AS (SELECT *, 2019 AS acs_year FROM cbg_b27_2019 UNION ALL BY NAME SELECT *, 2020 AS acs_year FROM cbg_b27_2020)"""

_POOLED_DUCKDB = "CAST((20000 * sum({n}) FILTER ({d} IS NOT NULL) + sum({d}) FILTER ({n} IS NOT NULL)) // (2 * nullif(sum({d}) FILTER ({n} IS NOT NULL), 0)) AS BIGINT) / 100.0"
AREA_ROLLUP_DUCKDB = f"""{CLEAN_ROWS_DUCKDB},
r AS (SELECT f.*, B27010e1 AS universe, if(risk_label = 'High Risk', hh_total, 0) AS high,
    [{", ".join(f"coalesce({c}, 0)" for c in BRACKETS)}] AS cells
  FROM f JOIN b19 ON b19.CENSUS_BLOCK_GROUP = f.census_block_group AND b19.acs_year = f.acs_year
  JOIN b27 ON b27.CENSUS_BLOCK_GROUP = f.census_block_group AND b27.acs_year = f.acs_year),
l AS (SELECT level, CASE level WHEN 'nation' THEN 'US' WHEN 'state' THEN census_block_group[:2] WHEN 'county' THEN census_block_group[:5]
    ELSE census_block_group[:11] END AS area_code, r.* FROM r, (VALUES ('nation'), ('state'), ('county'), ('tract')) v(level)),
c AS (SELECT level, area_code, acs_year, i, sum(cells[i]) AS n, [{", ".join(map(str, BRACKET_FLOORS))}, 200000] AS lows
  FROM l, range(1, 17) t(i) GROUP BY level, area_code, acs_year, i),
m AS (SELECT *, sum(n) OVER (PARTITION BY level, area_code, acs_year ORDER BY i) AS upto, sum(n) OVER (PARTITION BY level, area_code, acs_year) AS h FROM c),
median AS (SELECT level, area_code, acs_year, CAST(lows[i] + ((lows[i + 1] - lows[i]) * (h - 2 * (upto - n)) + n) // (2 * n) AS BIGINT) AS income
  FROM m WHERE n > 0 AND 2 * upto >= h QUALIFY row_number() OVER (PARTITION BY level, area_code, acs_year ORDER BY i) = 1)
SELECT level, area_code, acs_year, count(*) AS cbg_count, CAST(sum(hh_total) AS BIGINT) AS households,
  {_POOLED_DUCKDB.format(n="unemployed", d="labor_force")} AS unemployment_pct,
  {_POOLED_DUCKDB.format(n="rent_burdened_30_plus", d="renter_hh_total")} AS rent_burden_pct,
  {_POOLED_DUCKDB.format(n="uninsured_working_age", d="universe")} AS uninsured_pct,
  {_POOLED_DUCKDB.format(n="high", d="hh_total")} AS high_risk_hh_pct, any_value(income) AS median_income
FROM l LEFT JOIN median USING (level, area_code, acs_year) GROUP BY level, area_code, acs_year"""

_CHANGE_DUCKDB = """SELECT f.census_block_group AS g, f.acs_year AS y, '{metric}' AS metric, CAST({n} AS HUGEINT) AS n, CAST({d} AS HUGEINT) AS d,
    CAST({v} AS HUGEINT) AS v, CAST({w} AS HUGEINT) AS w
  FROM f JOIN {table} s ON s.CENSUS_BLOCK_GROUP = f.census_block_group AND s.acs_year = f.acs_year"""
_METRICS_DUCKDB = "\n  UNION ALL ".join(
    [
        _CHANGE_DUCKDB.format(metric="unemployment", table="b23", n="B23025e5", d="B23025e2", v="B23025m5 ** 2", w="B23025m2 ** 2"),
        _CHANGE_DUCKDB.format(metric="rent_burden", table="b25", n="B25070e9 + B25070e10", d="B25070e1", v="B25070m9 ** 2 + B25070m10 ** 2", w="B25070m1 ** 2"),
        _CHANGE_DUCKDB.format(metric="uninsured", table="b27", n="B27010e17 + B27010e33", d="B27010e1", v="B27010m17 ** 2 + B27010m33 ** 2", w="B27010m1 ** 2"),
    ]
)
SIGNIFICANT_CHANGES_DUCKDB = f"""{CLEAN_ROWS_DUCKDB},
u AS (SELECT * FROM ({_METRICS_DUCKDB}) WHERE n + d + v + w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY g, metric) = 2),
s AS (SELECT g[:5] AS county, metric, y, count(*) AS c, CAST(sum(n) AS HUGEINT) AS n, CAST(sum(d) AS HUGEINT) AS d,
  CAST(sum(v) AS HUGEINT) AS v, CAST(sum(w) AS HUGEINT) AS w FROM u GROUP BY ALL),
m AS (SELECT county, metric, y, c, 100.0::DOUBLE * n / nullif(d, 0) AS rate,
  100 * sqrt(v * d * d + if(v * d * d >= n * n * w, -1, 1) * n * n * w) / nullif(d * d, 0) AS margin FROM s)
SELECT a.county AS county_code, a.metric, a.c AS cbg_count, a.rate AS rate_2019, b.rate AS rate_2020, b.rate - a.rate AS change,
  sqrt(a.margin ** 2 + b.margin ** 2) AS change_margin, abs(b.rate - a.rate) > sqrt(a.margin ** 2 + b.margin ** 2) AS significant
FROM m a JOIN m b ON a.county = b.county AND a.metric = b.metric AND a.y = 2019 AND b.y = 2020"""

SCORE_VALIDATION_DUCKDB = f"""{CLEAN_ROWS_DUCKDB},
p AS (SELECT unnest(['US', f.census_block_group[:2]]) AS area_code, f.acs_year, adversity_score AS s, B17001e2 / B17001e1 AS r
  FROM f JOIN b17 ON b17.CENSUS_BLOCK_GROUP = f.census_block_group AND b17.acs_year = f.acs_year WHERE B17001e1 > 0 AND B17001e2 IS NOT NULL),
k AS (SELECT area_code, acs_year,
  rank() OVER (PARTITION BY area_code, acs_year ORDER BY s) + (count(*) OVER (PARTITION BY area_code, acs_year, s) - 1) / 2 AS a,
  rank() OVER (PARTITION BY area_code, acs_year ORDER BY r) + (count(*) OVER (PARTITION BY area_code, acs_year, r) - 1) / 2 AS b FROM p)
SELECT area_code, acs_year, count(*) AS cbg_count, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_correlation
FROM k GROUP BY area_code, acs_year"""
