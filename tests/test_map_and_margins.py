"""Neighbours on the map, margins of error, cleaned sources and forest attributions, on
rows made up for the tests."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import health_row, income_row, labor_row, rent_row, write_sources
from tractwise import jobs
from tractwise.operators.neighbors import nearest_neighbours
from tractwise.plans import cleaning
from tractwise.plans.attribution import feature_attribution
from tractwise.plans.neighbourhoods import neighbourhood_scores
from tractwise.plans.reliability import margin_of, rate_margin


@pytest.mark.parametrize("per_cell", [40, 20_000])
def test_neighbours_of_a_dense_cluster_with_outliers(spark, per_cell):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(900, 3)) * 1e-5, rng.normal(size=(60, 3)) * 50, np.tile(rng.normal(size=(1, 3)), (40, 1))])
    points[-40:, 2] += np.arange(40)  # many points on two planes
    rows = [(i, *map(float, p), 1 + i % 2) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "i long, x double, y double, z double, w long")
    found = {}
    for r in nearest_neighbours(df, "i", ["x", "y", "z"], "w", 4, per_cell).collect():
        found.setdefault(r["i"], []).extend([r["distance"]] * r["neighbour_weight"])
    gaps = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    for i, p in enumerate(points):
        copies = np.array([1 + j % 2 - (i == j) for j in range(len(points))])
        assert np.array_equal(sorted(found[i]), np.sort(np.repeat(gaps[i], copies))[:4])


def scores_around(spark, turn):
    """Forty made-up block groups near a longitude, three of them at one place, and a far pair in another year."""
    wrap = lambda lon: (lon + turn + 180) % 360 - 180
    rows = [(f"{i:012d}", 2019, 40 + (i * 7 % 11) / 10, wrap(i * 3 % 17 / 10), float(i)) for i in range(40)]
    rows += [(f"9{i:011d}", 2019, 10.0, wrap(5.0), 60.0 + i) for i in range(3)] + [("a", 2020, 1.0, wrap(0.0), 50.0), ("b", 2020, -80.0, wrap(9.0), 10.0)]
    rows += [("no place", 2019, None, 1.0, 99.0), rows[0]]
    fact = spark.createDataFrame(rows, "census_block_group string, acs_year int, latitude double, longitude double, adversity_score double")
    return {r[0]: tuple(r)[1:] for r in neighbourhood_scores(fact, 2).collect()}


def test_neighbourhoods_do_not_end_at_the_date_line(spark):
    found = scores_around(spark, 0)
    assert len(found) == 45 and found == scores_around(spark, 179.5)
    assert found["a"] == (2020, 50.0, 10.0, 0) and found["b"] == (2020, 10.0, 50.0, 1)
    assert found["9" + "0" * 11] == (2019, 60.0, 61.5, 2)


def test_margins_of_rates(spark):
    cells = {"B23025e5": (30, 30, 0, None), "B23025m5": (20, 2, 5, 1), "B23025e2": (400, 400, 0, 10), "B23025m2": (50, 90, 5, 1)}
    df = spark.createDataFrame(list(zip(*cells.values())), ", ".join(f"{c} long" for c in cells))
    found = [r[0] for r in df.select(F.expr(rate_margin(["B23025e5"], "B23025e2"))).collect()]
    share = 30 / 400
    expected = [100 * math.sqrt(20**2 - share**2 * 50**2) / 400, 100 * math.sqrt(2**2 + share**2 * 90**2) / 400]  # the second one would be below 0
    assert found[:2] == pytest.approx(expected) and found[2:] == [None, None]
    assert margin_of("B25070e10") == "B25070m10"


def test_cleaned_sources_list_each_block_group_once(spark, scratch):
    keys = ["060370001001", "060370001002", "060370001003"]
    income = [income_row(k, 160, 40_000) for k in keys]
    short = {**income[0], "CENSUS_BLOCK_GROUP": keys[0][1:]}  # lost its leading zero
    moved = {**income[2], "B19001e2": None, "B19001e3": 10}
    income[2] |= {"B19001e2": 10, "B19001e3": None}  # differs only in which cell is missing
    rows = lambda build, *cells: {2019: [build(k, *cells) for k in keys]}
    folder = write_sources(
        os.path.join(scratch, "repeats"), {2019: [*income, short, income[1], moved, income_row("06037000100x", 99, 1)]},
        rows(labor_row, 300, 200, 20), {2019: [rent_row(k, 80, 10, 10) for k in keys] * 2}, rows(health_row, 300, 10, 20),
        [("California ", "6", "37", "Los  Angeles"), ("California", "06", "037", "Los Angeles County")], [(k, 34.0, -118.0) for k in keys],
    )
    fact = jobs.clean_fact_build(spark, folder).collect()
    assert [(r["census_block_group"], r["state"], r["county"]) for r in sorted(fact)] == [(k, "California", "Los Angeles") for k in keys[:2]]
    left = spark.table("staging.unresolved_source_rows").where("table_name = 'cbg_b19_2019'").collect()
    assert sorted(r["CENSUS_BLOCK_GROUP"] for r in left) == [keys[2], keys[2], "06037000100x"]


def test_repeated_keys_of_all_tables_are_spread_over_tasks(spark, scratch):
    twice = lambda build, *cells: dict.fromkeys((2019, 2020), [build(f"{i:012d}", *cells) for i in range(300)] * 2)
    tables = twice(income_row, 160, 40_000), twice(labor_row, 100, 50, 5), twice(rent_row, 80, 10, 10), twice(health_row, 300, 10, 20)
    folder = write_sources(os.path.join(scratch, "many_repeats"), *tables)
    # One table fits into a task, all of them don't.
    settings = {f"spark.sql.adaptive.{k}": "16k" for k in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        cleaning.clean_views(jobs.raw_tables(spark, folder))
        found = spark.table(f"staging.{cleaning.REPEATS_TABLE}")
        places = [tuple(r) for r in found.select("table_name", F.input_file_name()).collect()]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert Counter(table for table, _ in places) == {f"cbg_{s}_{y}": 300 for s in ("b19", "b23", "b25", "b27") for y in (2019, 2020)}
    assert len({file for _, file in places}) > 1
