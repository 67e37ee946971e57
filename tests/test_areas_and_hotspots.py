"""Area measures and high-risk areas on rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractwise.operators.components import components
from tractwise.plans.areas import BRACKETS, pooled_median, score_validation
from tractwise.plans.hotspots import high_risk_clusters, high_risk_drivers


def median_of(spark, cells):
    df = spark.createDataFrame([tuple(cells.get(i, 0) for i in range(16))], ", ".join(f"{c} long" for c in BRACKETS))
    return df.select(F.expr(pooled_median())).first()[0]


def test_pooled_median_lies_within_its_bracket(spark):
    assert median_of(spark, {}) is None
    assert median_of(spark, {0: 3}) == 5000
    assert median_of(spark, {0: 4, 9: 4}) == 10000  # half of all households end here
    assert median_of(spark, {1: 1, 2: 6}) == 17083  # 15000 + 5000 * 2.5 / 6
    assert median_of(spark, {3: 1, 15: 2}) == 200000


FACT = "census_block_group string, acs_year int, latitude double, longitude double, hh_total long, adversity_score double, risk_label string"


def clusters(spark, places, link_km=5.0, turn=0.0):
    wrap = lambda lon: (lon + turn + 180) % 360 - 180
    rows = [(f"{i:012d}", 2019 + i % 2, lat, wrap(lon), 100, 60.0, "High Risk") for i, (lat, lon) in enumerate(places)]
    rows += [("x", 2019, None, 1.0, 100, 60.0, "High Risk"), ("y", 2019, *places[0], 100, 1.0, "Low Risk")]
    found = high_risk_clusters(spark.createDataFrame(rows, FACT), link_km)
    return {(r["acs_year"], r["cluster_id"]): r["cbg_count"] for r in found.collect()}


def linked_by_hand(places, link_km):
    """Clusters by comparing all pairs of points."""
    lat, lon = np.radians(np.array(places)).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    year = np.arange(len(places)) % 2
    near = (2 * 6371 * np.arcsin(np.sqrt(half)) <= link_km) & (year[:, None] == year)
    label = np.arange(len(places))
    while True:
        lower = np.where(near, label, len(places)).min(1)
        if (lower == label).all():
            return {(2019 + int(c % 2), f"{c:012d}"): int((label == c).sum()) for c in np.unique(label)}
        label = lower


def test_clusters_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    dense = rng.normal(size=(400, 2)) * 0.05 + [40, 179.97]  # one crowded city on the date line
    chain = [(10 + i * 0.08, 20.0) for i in range(30)]  # 8.9 km apart, and 17.8 km within a year
    places = [tuple(map(float, p)) for p in dense] + chain + [(89.99, 0.0), (0.0, 0.0), (89.99, 180.0), (10.0, 20.0)]
    places = [(lat, (lon + 180) % 360 - 180) for lat, lon in places]
    for link_km in (0.7, 5.0, 18.0):
        want = linked_by_hand(places, link_km)
        assert clusters(spark, places, link_km) == want
    assert clusters(spark, places, 18.0, turn=77.0) == want


def test_causes_of_changes(spark):
    rows = [
        ("a", 2019, 10.0, 0.0, None, 100, "Low Risk"), ("a", 2020, 50.0, 0.0, 10.0, 120, "High Risk"),
        ("b", 2019, 11.0, 68.0, 11.0, 90, "High Risk"), ("b", 2020, 11.0, 3.0, 0.0, 80, "Low Risk"),
        ("c", 2020, 90.0, 0.0, 0.0, 70, "High Risk"), ("d", 2019, 90.0, 0.0, 0.0, 60, "High Risk"),
        ("e", 2019, 90.0, 0.0, 0.0, 60, "High Risk"), ("e", 2020, 90.0, 0.0, 0.0, 60, "High Risk"),
    ]
    columns = "census_block_group string, acs_year int, unemployment_rate_pct double, rent_burden_rate_pct double, uninsured_rate_pct double, hh_total long, risk_label string"
    surveyed = spark.createDataFrame([("c", 2019), ("c", 2020), ("d", 2019)], "census_block_group string, acs_year int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in high_risk_drivers(spark.createDataFrame(rows, columns), surveyed).collect()}
    assert len(found) == 10
    assert {k: v for k, v in found.items() if v != (0, 0)} == {
        ("entered", "unemployment"): (1, 120), ("left", "rent_burden"): (1, 90), ("entered", "dropped"): (1, 70), ("left", "not_surveyed"): (1, 60),
    }


@pytest.mark.parametrize("bend", [float, math.sqrt])
def test_rank_correlation_shares_ranks_of_equal_values(spark, bend):
    rows = [("010000000001", 10.0, 1, 2), ("010000000002", 20.0, 2, 4), ("010000000003", 20.0, 3, 4), ("020000000001", 90.0, 0, 5), ("020000000002", 5.0, 0, 0)]
    fact = spark.createDataFrame([(g, 2019, bend(s)) for g, s, _, _ in rows], "census_block_group string, acs_year int, adversity_score double")
    poverty = spark.createDataFrame([(g, 2019, b, u) for g, _, b, u in rows], "census_block_group string, acs_year int, below_poverty long, poverty_universe long")
    found = {r["area_code"]: (r["cbg_count"], r["rank_correlation"]) for r in score_validation(fact, poverty).collect()}
    # Ranks 1, 2.5, 2.5 against 1.5, 1.5, 3; for the nation 1, 2.5, 2.5, 4 against 2.5, 2.5, 4, 1.
    assert found["01"] == (3, pytest.approx(0.5)) and found["02"] == (1, None)
    assert found["US"] == (4, pytest.approx(np.corrcoef([1, 2.5, 2.5, 4], [2.5, 2.5, 4, 1])[0, 1]))


def test_components_of_a_long_chain_in_order(spark):
    links = spark.range(1, 3000).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 5000L, 4000L UNION ALL SELECT 6000L, 6000L"))
    found = components(links)
    assert found.count() == 3002
    assert {tuple(r) for r in found.groupBy("component").count().collect()} == {(1, 3000), (4000, 2)}
