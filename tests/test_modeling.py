"""The classifier stage: exact neighbours against brute force, SMOTE rows on
true neighbour segments, grouped stratified splits and folds, the quality
bar, and Shapley attributions that add up to the prediction."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractwise import jobs
from tractwise.operators.neighbors import nearest_neighbours
from tractwise.operators.ranking import explode_counts, positions, uniform


def brute_force_kth(points, k):
    """For each point id, the sorted distances to its k nearest other rows."""
    ids = [p[0] for p in points]
    xy = np.array([[p[1], p[2]] for p in points])
    w = np.array([p[3] for p in points])
    out = {}
    for i, pid in enumerate(ids):
        d = np.sqrt(((xy - xy[i]) ** 2).sum(axis=1))
        expanded = []
        for j in np.argsort(d, kind="stable"):
            copies = w[j] - 1 if j == i else w[j]
            expanded.extend([d[j]] * int(copies))
        out[pid] = expanded[:k]
    return out


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(3)
    pts = []
    # A tight cluster, a broad cloud, a few far outliers and repeated points.
    for i in range(150):
        pts.append((i, 10 + rng.gauss(0, 0.01), 0.5 + rng.gauss(0, 0.01), 1))
    for i in range(150, 300):
        pts.append((i, rng.uniform(8, 13), rng.uniform(0, 1), 1))
    pts += [(300, 40.0, 0.5, 1), (301, -30.0, 7.0, 1), (302, 10.0, 0.5, 6), (303, 11.0, 0.2, 2)]
    df = spark.createDataFrame(pts, "pid long, x double, y double, w long")
    k = 5
    got = nearest_neighbours(df, "pid", ["x", "y"], "w", k, max_per_cell=16).collect()
    per_point = {}
    for r in got:
        per_point.setdefault(r["pid"], []).extend([r["distance"]] * r["neighbour_weight"])
    want = brute_force_kth(pts, k)
    assert set(per_point) == set(want)
    for pid, dists in want.items():
        assert sorted(per_point[pid]) == pytest.approx(dists, abs=1e-12), pid


def test_positions_are_exact_and_dense(spark):
    rows = [(i % 3, float(i * 7919 % 1000) / 1000.0, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, u double, id long")
    got = positions(df, ["g"], [], "u", buckets=16).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["u"], r["id"], r["position"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for *_, p in items] == list(range(len(items)))


def test_explode_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 10000), ("b", 3), ("c", 0)], "k string, n long")
    got = explode_counts(df, "n", "i", chunk=100).groupBy("k").agg(F.count("*").alias("c"), F.countDistinct("i").alias("d"))
    assert sorted(map(tuple, got.collect())) == [("a", 10000, 10000), ("b", 3, 3)]


@pytest.fixture(scope="module")
def small_train(spark):
    # Made-up training rows: 60 low-risk and 9 high-risk block groups, two of
    # them repeated and one high-risk row missing a feature.
    rng = random.Random(11)
    rows = [(f"99{i:010d}", rng.uniform(10, 12), rng.uniform(0, 0.4), 0) for i in range(60)]
    highs = [(f"98{i:010d}", rng.uniform(9, 10.5), rng.uniform(0.3, 0.8), 1) for i in range(8)]
    rows += highs + [highs[0], highs[1], ("980000000099", 9.5, None, 1)]
    return spark.createDataFrame(rows, "census_block_group string, log_median_income double, pct_under_25k double, label int")


def test_holdout_meets_quality_bar(spark, data_dir):
    row = jobs.holdout_evaluation(spark, os.path.join(data_dir, "sf0.1")).first()
    assert row["auc"] >= 0.85
    split = jobs.stratified_split(spark, os.path.join(data_dir, "sf0.1"))
    test_rows = split.where("split = 'test'")
    assert row["tp"] + row["fp"] + row["tn"] + row["fn"] == test_rows.count()
    assert row["tp"] + row["fn"] == test_rows.where("label = 1").count()


def test_attributions_add_up(spark, data_dir):
    out = jobs.feature_attribution(spark, os.path.join(data_dir, "sf0.01"), background_size=20)
    sums = out.groupBy("census_block_group", "acs_year", "base_value", "prediction").agg(
        F.sum("attribution").alias("total"), F.count("*").alias("n")
    )
    for r in sums.collect():
        assert r["n"] % 2 == 0
        assert math.isclose(r["base_value"] + r["total"] / (r["n"] // 2), r["prediction"], abs_tol=1e-6)


def test_uniform_is_in_unit_interval(spark):
    df = spark.range(2000).select(uniform(9, "id").alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0 <= lo and hi < 1


def test_cross_validation_meets_quality_bar(spark, data_dir):
    rows = {r["fold"]: r for r in jobs.random_forest_cv(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert rows[0]["auc"] >= 0.85
    assert rows[0]["n_rows"] == sum(rows[f]["n_rows"] for f in range(1, 6))
    assert rows[0]["n_positive"] == sum(rows[f]["n_positive"] for f in range(1, 6))
    train = jobs.stratified_split(spark, os.path.join(data_dir, "sf0.1")).where("split = 'train'")
    assert rows[0]["n_rows"] == train.count()


def test_explode_counts_in_place_when_counts_are_small(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 0)], "k string, n long")
    got = explode_counts(df, "n", "i", chunk=100, max_count=3).orderBy("k", "i").collect()
    assert [(r["k"], r["i"]) for r in got] == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]


def test_weighted_positions_are_cumulative_weights(spark):
    rows = [(i % 2, (i * 37 % 101) / 101.0, i, 1 + i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, u double, id long, w long")
    got = positions(df, ["g"], [], "u", "start", buckets=8, weight="w").collect()
    for g in (0, 1):
        items = sorted((r["u"], r["id"], r["w"], r["start"]) for r in got if r["g"] == g)
        total = 0
        for _, _, w, start in items:
            assert start == total
            total += w
