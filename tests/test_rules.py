"""The model's rules on small hand-built tables: exact half-up rates, the
uncapped score, staged rounding, tiers, filters, joins and unweighted means."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from builders import health_row, income_row, labor_row, rent_row, write_sources
from tractwise import jobs
from tractwise.functions import composite_score, exact_mean, rate_pct, tier_label, weighted_terms

COUNTY = [("Alpha", "1", "001", "First County")]

# (name, unemployed / labor force, burdened / renters, uninsured / universe,
#  expected rates, expected score, expected label)
SCORE_CASES = [
    ("base", (30, 600), (60, 200), (36, 1200), (5.0, 30.0, 3.0), 19.9, "Low Risk"),
    ("no labor force", (30, 0), (60, 200), (36, 1200), (None, 30.0, 3.0), 14.4, "Low Risk"),
    ("null unemployed", (None, 600), (60, 200), (36, 1200), (None, 30.0, 3.0), 14.4, "Low Risk"),
    ("no renters", (30, 600), (60, 0), (36, 1200), (5.0, None, 3.0), 7.5, "Low Risk"),
    ("null rent cells", (30, 600), (None, 200), (36, 1200), (5.0, 0.0, 3.0), 7.5, "Low Risk"),
    ("tie doubles miss", (23, 160), (60, 200), (36, 1200), (14.38, 30.0, 3.0), 30.2, "Low Risk"),
    ("raw score 49.95", (301, 1000), (80, 200), (6, 1200), (30.1, 40.0, 0.5), 50.0, "High Risk"),
    ("just below", (301, 1000), (80, 200), (5, 1200), (30.1, 40.0, 0.42), 49.9, "Low Risk"),
    ("above 100", (600, 600), (200, 200), (1200, 1200), (100.0, 100.0, 100.0), 219.3, "High Risk"),
]


def cbg(i: int, state: str = "01", county: str = "001") -> str:
    return f"{state}{county}{i:07d}"


@pytest.fixture(scope="module")
def score_folder(scratch):
    b19, b23, b25, b27, centroids = [], [], [], [], []
    for i, (_, (un, lf), (bur, rent), (unins, univ), *_rest) in enumerate(SCORE_CASES):
        key = cbg(i)
        b19.append(income_row(key, 100, 60000))
        b23.append(labor_row(key, 1000, lf, un))
        if bur is None:
            b25.append(rent_row(key, rent, None, None))
        else:
            b25.append(rent_row(key, rent, bur - bur // 3, bur // 3))
        b27.append(health_row(key, univ, unins // 2, unins - unins // 2))
        centroids.append((key, 30.0, -90.0))
    return write_sources(
        os.path.join(scratch, "score_cases"),
        b19={2019: b19}, b23={2019: b23}, b25={2019: b25}, b27={2019: b27},
        counties=COUNTY, centroids=centroids,
    )


def test_rates_score_and_label(spark, score_folder):
    fact = {r["census_block_group"]: r for r in jobs.mart_block_group_fact(spark, score_folder).collect()}
    assert len(fact) == len(SCORE_CASES)
    for i, (name, *_, rates, score, label) in enumerate(SCORE_CASES):
        row = fact[cbg(i)]
        got = (row["unemployment_rate_pct"], row["rent_burden_rate_pct"], row["uninsured_rate_pct"])
        assert got == rates, name
        assert row["adversity_score"] == score, name
        assert row["risk_label"] == label, name


def test_means_skip_nulls_and_ignore_population(spark, score_folder):
    # "base" and "no renters" alone in one group: rent mean 30.00, score mean 13.7.
    fact = jobs.mart_block_group_fact(spark, score_folder).where(
        F.col("census_block_group").isin(cbg(0), cbg(3))
    )
    from tractwise.plans.marts import national_summary

    row = national_summary(fact).collect()[0]
    assert row["avg_rent_burden_pct"] == 30.0
    assert row["avg_adversity_score"] == 13.7
    assert row["cbg_count"] == 2
    assert row["high_risk_cbg_count"] + row["low_risk_cbg_count"] == 2


def test_rate_is_exact_half_up(spark):
    pairs = [(n, d) for d in range(1, 161) for n in range(0, d + 1, 3)] + [(23, 160), (1, 200), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", F.expr(rate_pct("n", "d")).cast("string").alias("r")).collect()
    for r in got:
        want = (Decimal(100 * r["n"]) / Decimal(r["d"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(r["r"]) == want, (r["n"], r["d"])


def test_rate_null_on_zero_or_missing(spark):
    df = spark.createDataFrame([(1, 0), (None, 5), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(F.expr(rate_pct("n", "d"))).collect()] == [None, None, None]


def test_exact_mean_avoids_double_rounding(spark):
    # 2001 values of 14.37 and 1999 of 14.38: the exact mean 14.374997... rounds
    # to 14.37, while rounding first to six places would give 14.38.
    values = [14.37] * 2001 + [14.38] * 1999
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(F.expr(exact_mean("x", 2, 2)).cast("double")).first()[0] == 14.37


def test_weights_fold_to_exact_integers():
    coefficients, denominator = weighted_terms([("u", 30, "0.33"), ("r", 80, "0.33"), ("h", 50, "0.34")])
    assert [a / denominator for _, a in coefficients] == [1.1, 0.4125, 0.68]


def test_custom_score_is_monotone(spark):
    rows = [(u, 10.0, 2.0) for u in (0.0, 1.0, 5.5, 30.0, 99.99)]
    df = spark.createDataFrame(rows, "unemployment_rate_pct double, rent_burden_rate_pct double, uninsured_rate_pct double")
    terms = [("unemployment_rate_pct", 7, "0.5"), ("rent_burden_rate_pct", 90, "0.25"), ("uninsured_rate_pct", 40, "0.25")]
    scores = [r[0] for r in df.select(F.expr(composite_score(terms)).cast("double")).collect()]
    assert scores == sorted(scores)


def test_tier_cut_points(spark):
    medians = [24999, 25000, 49999, 50000, 99999, 100000, None]
    df = spark.createDataFrame([(m,) for m in medians], "m long")
    tiers = [r[0][:6] for r in df.select(F.expr(tier_label("m"))).collect()]
    assert tiers == ["Tier 1", "Tier 2", "Tier 2", "Tier 3", "Tier 3", "Tier 4", "Tier 4"]


def test_custom_tiers_need_ascending_cuts():
    with pytest.raises(ValueError):
        tier_label("m", (50000, 25000), ("a", "b", "c"))
    with pytest.raises(ValueError):
        tier_label("m", (25000,), ("a",))


@pytest.fixture(scope="module")
def join_folder(scratch):
    k = {
        "t1": cbg(1), "t2a": cbg(2), "t2b": cbg(3), "t3a": cbg(4), "t3b": cbg(5), "t4": cbg(6),
        "null_median": cbg(7), "null_brackets": cbg(8), "hh0": cbg(9), "hh_null": cbg(10),
        "hh50": cbg(11), "hh51": cbg(12), "pop0": cbg(13), "universe0": cbg(14),
        "unpadded_county": cbg(15, "02", "001"), "twice": cbg(16, "03", "001"), "no_centroid": cbg(17),
        "housing_2020": cbg(18),
    }
    medians = {"t1": 24999, "t2a": 25000, "t2b": 49999, "t3a": 50000, "t3b": 99999, "t4": 100000}
    b19 = [income_row(k[n], 100, m) for n, m in medians.items()]
    b19 += [
        income_row(k["null_median"], 100, None),
        income_row(k["null_brackets"], 100, 40000, [None] * 16),
        income_row(k["hh0"], 0, 40000),
        income_row(k["hh_null"], None, 40000),
        income_row(k["hh50"], 50, 40000),
        income_row(k["hh51"], 51, 40000),
    ]
    b19 += [income_row(k[n], 100, 40000) for n in ("pop0", "universe0", "unpadded_county", "twice", "no_centroid")]
    everyone = [v for n, v in k.items() if n != "housing_2020"]
    b23 = [labor_row(c, 0 if c == k["pop0"] else 1000, 600, 30) for c in everyone]
    b25 = [rent_row(c, 200, 40, 20) for c in everyone]
    b27 = [health_row(c, 0 if c == k["universe0"] else 1200, 18, 18) for c in everyone]
    centroids = [(c, 30.0, -90.0) for c in k.values() if c != k["no_centroid"]]
    counties = COUNTY + [("Beta", "2", "1", "Unpadded County"), ("Gamma", "3", "001", "Twice"), ("Gamma", "3", "001", "Twice  ")]
    folder = write_sources(
        os.path.join(scratch, "join_cases"),
        b19={2019: b19, 2020: [income_row(k["housing_2020"], 100, 40000)] + [income_row(k["no_centroid"], 100, 40000)]},
        b23={2019: b23, 2020: [labor_row(k["housing_2020"], 1000, 600, 30), labor_row(k["no_centroid"], 1000, 600, 30)]},
        b25={2019: b25, 2020: [rent_row(k["housing_2020"], 200, 40, 20), rent_row(k["no_centroid"], 200, 40, 20)]},
        b27={2019: b27, 2020: [health_row(k["housing_2020"], 1200, 18, 18), health_row(k["no_centroid"], 1200, 18, 18)]},
        counties=counties,
        centroids=centroids,
    )
    return folder, k


def test_staging_tiers_and_household_filter(spark, join_folder):
    folder, k = join_folder
    staged = {r["census_block_group"]: r for r in jobs.stg_income_brackets(spark, folder).where("acs_year = 2019").collect()}
    for name, tier in (("t1", 1), ("t2a", 2), ("t2b", 2), ("t3a", 3), ("t3b", 3), ("t4", 4), ("null_median", 4)):
        assert staged[k[name]]["income_tier"].startswith(f"Tier {tier}"), name
    row = staged[k["null_brackets"]]
    assert [row[c] for c in ("hh_under_25k", "hh_25k_to_50k", "hh_50k_to_100k", "hh_over_100k")] == [0, 0, 0, 0]
    assert k["hh0"] not in staged and k["hh_null"] not in staged
    assert k["hh50"] in staged and k["hh51"] in staged


def test_fact_filters_and_joins(spark, join_folder):
    folder, k = join_folder
    fact = jobs.mart_block_group_fact(spark, folder).collect()
    keys = [(r["census_block_group"], r["acs_year"]) for r in fact]
    in_fact = {c for c, _ in keys}
    assert k["null_median"] not in in_fact
    assert k["hh50"] not in in_fact and k["hh51"] in in_fact
    assert k["pop0"] not in in_fact and k["universe0"] not in in_fact
    assert k["unpadded_county"] not in in_fact
    assert keys.count((k["twice"], 2019)) == 2
    assert k["no_centroid"] not in in_fact
    assert [y for c, y in keys if c == k["housing_2020"]] == [2020]
    assert k["t1"] in in_fact and k["t4"] in in_fact


def test_health_view_joins_county_twice(spark, join_folder):
    folder, k = join_folder
    rows = jobs.stg_health_geo(spark, folder).where(F.col("census_block_group") == k["twice"]).collect()
    assert sorted(r["county"] for r in rows) == ["Twice", "Twice  "]


def test_empty_table_counts_zero(spark, scratch):
    folder = write_sources(
        os.path.join(scratch, "empty_2020"),
        b19={2019: [income_row(cbg(1), 100, 50000)]},
        counties=COUNTY,
    )
    counts = {r["survey_year"]: r["row_count"] for r in jobs.source_row_counts(spark, folder).collect()}
    assert counts == {"2019": 1, "2020": 0}


def test_repartitioning_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fact = jobs._fact(spark, folder)
    from tractwise.plans.marts import national_summary

    a = sorted(national_summary(fact).collect())
    b = sorted(national_summary(fact.repartition(13, "state")).collect())
    assert a == b
