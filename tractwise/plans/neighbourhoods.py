"""Block groups compared with those around them on the map.

Places are points on a unit sphere in three dimensions, where the straight-line
distance ranks pairs as the great-circle distance does and longitude has no edge. The
survey year is a fourth coordinate with steps longer than any distance on the sphere, so
one search serves all years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import fixed
from ..operators.neighbors import nearest_neighbours
from ..session import checkpoint
from ..spec import OUT_KEY, RISK_THRESHOLD, YEAR
from .marts import MART_BLOCK_GROUP_FACT_DUCKDB

YEAR_GAP = 10.0


def on_sphere(latitude: str = "latitude", longitude: str = "longitude") -> list:
    """A place's coordinates on the unit sphere, as columns x, y and z."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def neighbourhood_scores(fact: DataFrame, k: int = 8, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Each block group's score beside the mean score of its ``k`` nearest ones of that year.

    Block groups without coordinates are left out; of repeated rows the highest score
    counts. Those at one place are searched as one point: any of them serve as each
    other's neighbours, so ``k + 1`` per place are enough.
    """
    rows = fact.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy(OUT_KEY, YEAR)
    points = checkpoint(rows.agg(F.max("adversity_score").alias("score"), F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude")))
    place = [YEAR, "latitude", "longitude"]
    few = points.withColumn("n", F.row_number().over(Window.partitionBy(*place).orderBy(OUT_KEY))).where(F.col("n") <= k + 1)
    members = F.sort_array(F.collect_list(F.struct(OUT_KEY, "score"))).alias("members")
    places = few.groupBy(*place).agg(members).withColumn("id", F.monotonically_increasing_id())
    places = checkpoint(places.select("*", *on_sphere(), (F.col(YEAR) * YEAR_GAP).alias("era"), F.lit(1).alias("weight")))

    near = nearest_neighbours(places, "id", ["x", "y", "z", "era"], "weight", k).where(F.col("distance") < YEAR_GAP / 2)
    around = near.join(places.select(F.col("id").alias("neighbour_id"), "members"), "neighbour_id").groupBy("id")
    around = around.agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour_id", "members")))["members"].alias("around"))
    known = places.join(around, "id", "left").select(*place, "members", F.flatten("around")["score"].alias("outside"))

    own = F.filter("members", lambda m: m[OUT_KEY] != F.col(OUT_KEY))["score"]
    nearest = F.slice(F.concat(own, F.coalesce("outside", F.array().cast("array<double>"))), 1, k)
    tenths = F.aggregate(F.transform("nearest", lambda s: F.round(s * 10).cast("long")), F.lit(0).cast("long"), lambda total, s: total + s)
    mean = f"round({fixed('tenths', 0)} / {fixed('nullif(size(nearest), 0)', 0)} / 10, 1)"
    return (
        points.join(known, place)
        .withColumn("nearest", nearest)
        .withColumn("tenths", tenths)
        .select(
            OUT_KEY, YEAR, "score", F.expr(mean).cast("double").alias("neighbour_score"),
            F.size(F.filter("nearest", lambda s: s >= threshold)).cast("long").alias("high_risk_neighbours"),
        )
    )


# DuckDB statement of the same result by comparing all pairs, used by the tests.
NEIGHBOURHOOD_SCORES_DUCKDB = f"""WITH p AS (
  SELECT census_block_group AS g, acs_year AS y, max(adversity_score) AS score, radians(min(latitude)) AS lat, radians(min(longitude)) AS lon
  FROM ({MART_BLOCK_GROUP_FACT_DUCKDB}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), n AS (
  SELECT a.g, a.y, b.score, row_number() OVER (PARTITION BY a.g, a.y ORDER BY
    pow(cos(a.lat) * cos(a.lon) - cos(b.lat) * cos(b.lon), 2) + pow(cos(a.lat) * sin(a.lon) - cos(b.lat) * sin(b.lon), 2) + pow(sin(a.lat) - sin(b.lat), 2)) AS r
  FROM p a JOIN p b ON a.y = b.y AND a.g <> b.g QUALIFY r <= 8
), m AS (
  SELECT g, y, CAST(sum(round(score * 10)) AS BIGINT) AS t, count(*) AS c, count(*) FILTER (WHERE score >= 50) AS high FROM n GROUP BY ALL
)
SELECT p.g AS census_block_group, p.y AS acs_year, p.score, ((2 * t + c) // (2 * c)) / 10.0 AS neighbour_score, coalesce(high, 0) AS high_risk_neighbours
FROM p LEFT JOIN m USING (g, y)"""
