"""High-risk block groups: where they cluster on the map, and why their number changed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decimal_literal, exact_mean, fixed, weighted_terms, zero_if_null
from ..operators.components import components
from ..session import saved
from ..spec import DEFAULT_SPEC, HIGH_RISK, OUT_KEY, YEAR, YEARS, CensusSpec
from .areas import CLEAN_ROWS_DUCKDB
from .neighbourhoods import on_sphere

EARTH_KM = 6371.0
#: Pairs whose distance differs from the link distance by less may be linked or not.
TOLERANCE_KM = 1e-6
AXES = ("x", "y", "z")


def _boxes(points: DataFrame, *keys) -> DataFrame:
    """The bounds of the points of every cell."""
    return points.groupBy(*keys).agg(*[f(a).alias(f"{a}_{side}") for a in AXES for f, side in ((F.min, "low"), (F.max, "high"))])


def _sides(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(*[F.col(c).alias(f"{side}_{c}") for c in boxes.columns])


def _judged(pairs: DataFrame, reach: float) -> DataFrame:
    """Pairs of boxes with points in reach: all of them (sure) or possibly some."""
    gap, span = F.lit(0.0), F.lit(0.0)
    for a in AXES:
        up, down = F.col(f"a_{a}_low") - F.col(f"b_{a}_high"), F.col(f"b_{a}_low") - F.col(f"a_{a}_high")
        gap = gap + F.pow(F.greatest(up, down, F.lit(0.0)), 2)
        span = span + F.pow(F.greatest(F.abs(up), F.abs(down)), 2)
    found = pairs.where(gap <= reach**2).withColumn("sure", span <= reach**2)
    return saved(found.select("a_node", "b_node", "a_cell", "b_cell", "sure"))


def linked_areas(points: DataFrame, link_km: float) -> DataFrame:
    """``points`` (id, era, x, y, z on the unit sphere) with the smallest id that links of
    at most ``link_km`` within the same era lead to, as ``cluster``.

    Points are put into cells so small that all points of one are linked, and a cell
    becomes one node. Whether two cells touch is decided by the bounds of their points:
    linked if even the farthest corners are in reach, apart if not even the nearest are.
    Only pairs in between are split into smaller cells and judged again, until their
    cells are smaller than the tolerance. A dense cluster thus costs as many nodes as it
    covers cells, never its pairs of points.
    """
    reach = 2 * math.sin(min(max(link_km, TOLERANCE_KM) / (2 * EARTH_KM), math.pi / 2))
    width = reach / math.sqrt(3)
    levels = max(0, math.ceil(math.log(width * EARTH_KM / (TOLERANCE_KM / 4), 4)))
    finest = width / 4**levels
    cell = lambda level: F.struct(*[F.shiftright(f"{a}_place", 2 * (levels - level)).alias(a) for a in AXES])
    placed = points.select("*", *[F.floor(F.col(a) / finest).cast("long").alias(f"{a}_place") for a in AXES]).withColumn("cell", cell(0))
    nodes = placed.groupBy("era", "cell").agg(F.min("id").alias("node"))
    placed = saved(placed.join(nodes, ["era", "cell"]))

    boxes = saved(_boxes(placed, "era", "node", "cell"))
    near = boxes
    for a in AXES:
        near = near.withColumn(f"{a}_near", F.explode(F.sequence(F.col(f"cell.{a}") - 2, F.col(f"cell.{a}") + 2)))
    around = F.struct(*[F.col(f"a_{a}_near").alias(a) for a in AXES])
    left, right = _sides(near, "a"), _sides(boxes, "b")
    pairs = left.join(right, (F.col("a_era") == F.col("b_era")) & (around == F.col("b_cell")) & (F.col("a_node") < F.col("b_node")))
    judged = _judged(pairs, reach)
    links = judged.where("sure").select("a_node", "b_node")
    for level in range(1, levels + 1):
        open_pairs = judged.where("NOT sure").join(links, ["a_node", "b_node"], "left_anti")
        if open_pairs.isEmpty():
            break
        split = saved(_boxes(placed, "node", cell(level - 1).alias("parent"), cell(level).alias("cell")))
        pairs = open_pairs.select("a_node", "b_node", F.col("a_cell").alias("a_parent"), F.col("b_cell").alias("b_parent"))
        pairs = pairs.join(_sides(split, "a"), ["a_node", "a_parent"]).join(_sides(split, "b"), ["b_node", "b_parent"])
        judged = _judged(pairs, reach)
        links = links.union(judged.where(F.col("sure") | F.lit(level == levels)).select("a_node", "b_node"))
    reached = components(links.toDF("a", "b"))
    return placed.join(reached, "node", "left").select(*points.columns, F.coalesce("component", "node").alias("cluster"))


def high_risk_clusters(fact: DataFrame, link_km: float = 5.0) -> DataFrame:
    """The connected areas that high-risk block groups form in each year, with their size.
    Block groups without coordinates are left out."""
    rows = fact.where((F.col("risk_label") == HIGH_RISK) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    name = F.concat_ws(" ", YEAR, OUT_KEY).alias("id")
    points = rows.select(name, F.col(YEAR).alias("era"), *on_sphere(), OUT_KEY, "hh_total", "adversity_score")
    return linked_areas(points, link_km).groupBy(F.col("era").alias(YEAR), "cluster").agg(
        F.min(OUT_KEY).alias("cluster_id"),
        F.count("*").alias("cbg_count"),
        F.countDistinct(F.substring(OUT_KEY, 1, 5)).alias("county_count"),
        F.sum("hh_total").alias("households"),
        F.expr(exact_mean("adversity_score", 1, 1)).cast("double").alias("avg_adversity_score"),
    ).drop("cluster")


#: Rates of the score by the name under which a change is reported.
CAUSES = {"unemployment": "unemployment_rate_pct", "rent_burden": "rent_burden_rate_pct", "uninsured": "uninsured_rate_pct"}


def high_risk_drivers(fact: DataFrame, surveyed: DataFrame, spec: CensusSpec = DEFAULT_SPEC, years: tuple[int, int] = YEARS) -> DataFrame:
    """Block groups that are high-risk in exactly one of two years, by the cause.

    The cause is the rate that moved the score most, a missing rate counting as 0 as in
    the score. A block group that the fact lacks in the other year was dropped by the
    build if ``surveyed`` (block group, year) lists it then, and else not surveyed.
    """
    coefficients, _ = weighted_terms(spec.score_terms)
    shares = {rate: f"{decimal_literal(a)} * {zero_if_null(fixed(rate, 2))}" for rate, a in coefficients}
    parts = [F.expr(shares[rate]).alias(cause) for cause, rate in CAUSES.items()]
    own = [(F.col("risk_label") == HIGH_RISK).alias("high"), F.col("hh_total").alias("hh")]
    first, second = (
        fact.where(F.col(YEAR) == y).select(OUT_KEY, F.struct(*own, *parts).alias(side)) for y, side in zip(years, ("old", "new"))
    )
    is_high = lambda side: F.coalesce(F.col(f"{side}.high"), F.lit(False))
    moved = first.join(second, OUT_KEY, "full").where(is_high("old") != is_high("new")).withColumn("entered", is_high("new"))
    other = F.when(F.col("entered"), years[0]).otherwise(years[1])
    listed = surveyed.select(OUT_KEY, YEAR, F.lit(True).alias("listed"))
    moved = moved.withColumn(YEAR, other).join(listed, [OUT_KEY, YEAR], "left")

    change = {cause: F.col(f"new.{cause}") - F.col(f"old.{cause}") for cause in CAUSES}
    most = F.when(F.col("entered"), F.greatest(*change.values())).otherwise(F.least(*change.values()))
    cause = F.when(F.col("old").isNull() | F.col("new").isNull(), F.when(F.col("listed"), "dropped").otherwise("not_surveyed"))
    for name, value in change.items():
        cause = cause.when(value == most, name)
    counted = moved.groupBy(F.when(F.col("entered"), "entered").otherwise("left").alias("direction"), cause.alias("cause")).agg(
        F.count("*").alias("cbg_count"), F.sum(F.when(F.col("entered"), F.col("new.hh")).otherwise(F.col("old.hh"))).alias("households")
    )
    names = ", ".join(f"'{c}'" for c in (*CAUSES, "dropped", "not_surveyed"))
    every = fact.sparkSession.sql(f"SELECT direction, explode(array({names})) AS cause FROM VALUES ('entered'), ('left') AS d(direction)")
    return every.join(counted, ["direction", "cause"], "left").fillna(0, ["cbg_count", "households"])


# DuckDB statements of the same results over the raw tables, used by the tests; the
# clusters compare all pairs of points.
HIGH_RISK_CLUSTERS_DUCKDB = f"""{CLEAN_ROWS_DUCKDB.replace("WITH ", "WITH RECURSIVE ", 1)},
p AS MATERIALIZED (SELECT census_block_group AS g, acs_year AS y, hh_total AS hh, adversity_score AS s, radians(latitude) AS lat, radians(longitude) AS lon
  FROM f WHERE risk_label = 'High Risk' AND latitude IS NOT NULL AND longitude IS NOT NULL),
e AS MATERIALIZED (SELECT a.y, a.g AS a, b.g AS b FROM p a JOIN p b ON a.y = b.y AND 2 * 6371 * asin(least(1, sqrt(
  pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 5),
r AS (SELECT y, a, b FROM e UNION SELECT r.y, r.a, e.b FROM r JOIN e ON r.y = e.y AND r.b = e.a),
c AS (SELECT y, b AS g, min(a) AS cluster FROM r GROUP BY ALL)
SELECT y AS acs_year, cluster AS cluster_id, count(*) AS cbg_count, count(DISTINCT g[:5]) AS county_count, CAST(sum(hh) AS BIGINT) AS households,
  CAST((2 * sum(CAST(round(s * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS BIGINT) / 10.0 AS avg_adversity_score
FROM p JOIN c USING (y, g) GROUP BY ALL"""

HIGH_RISK_DRIVERS_DUCKDB = f"""{CLEAN_ROWS_DUCKDB},
s AS (SELECT *, risk_label = 'High Risk' AS high, 11000 * coalesce(CAST(round(unemployment_rate_pct * 100) AS BIGINT), 0) AS u,
  4125 * coalesce(CAST(round(rent_burden_rate_pct * 100) AS BIGINT), 0) AS r, 6800 * coalesce(CAST(round(uninsured_rate_pct * 100) AS BIGINT), 0) AS h FROM f),
m AS (SELECT coalesce(a.census_block_group, b.census_block_group) AS g, coalesce(b.high, false) AS entered, a.high IS NULL OR b.high IS NULL AS alone,
    if(coalesce(b.high, false), b.hh_total, a.hh_total) AS hh, if(coalesce(b.high, false), 1, -1) AS way, b.u - a.u AS u, b.r - a.r AS r, b.h - a.h AS h
  FROM (FROM s WHERE acs_year = 2019) a FULL JOIN (FROM s WHERE acs_year = 2020) b USING (census_block_group)
  WHERE coalesce(a.high, false) <> coalesce(b.high, false)),
c AS (SELECT if(entered, 'entered', 'left') AS direction, hh, CASE
    WHEN alone AND EXISTS (FROM b19 WHERE CENSUS_BLOCK_GROUP = g AND acs_year = if(entered, 2019, 2020)) THEN 'dropped' WHEN alone THEN 'not_surveyed'
    WHEN way * u >= way * r AND way * u >= way * h THEN 'unemployment' WHEN way * r >= way * h THEN 'rent_burden' ELSE 'uninsured' END AS cause FROM m)
SELECT d.direction, k.cause, count(hh) AS cbg_count, CAST(coalesce(sum(hh), 0) AS BIGINT) AS households
FROM (VALUES ('entered'), ('left')) d(direction) CROSS JOIN (VALUES ('unemployment'), ('rent_burden'), ('uninsured'), ('dropped'), ('not_surveyed')) k(cause)
LEFT JOIN c ON c.direction = d.direction AND c.cause = k.cause GROUP BY ALL"""
