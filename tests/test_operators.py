"""The DataFrame operators composed step by step give the same fact rows and
summary as the SQL views and marts."""

import os

import pytest
from pyspark.sql import functions as F

from table_compare import canonical
from tractwise import jobs
from tractwise.functions import composite_score, risk_label, tier_label
from tractwise.operators.frames import (
    band_sums,
    centroid_lookup,
    county_lookup,
    decode_columns,
    join_subjects,
    join_topics,
    label_share,
    null_counts,
    preview,
    reliability_filter,
    row_count,
    universe_filter,
    with_rate,
)
from tractwise.operators.relational import stack_vintages, vintage_row_counts
from tractwise.plans.marts import FACT_COLUMNS, national_summary
from tractwise.spec import INCOME_BANDS, KEY, OUT_KEY

YEARS = (2019, 2020)


def fact_by_operators(spark, folder):
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    key = {"census_block_group": KEY}
    bands = [name for name, _ in INCOME_BANDS]
    income = stack_vintages(
        {
            y: decode_columns(
                band_sums(universe_filter(read(f"cbg_b19_{y}"), "B19001e1"), INCOME_BANDS),
                {**key, "median_hh_income": "B19013e1", "hh_total": "B19001e1", **{b: b for b in bands}},
            )
            for y in YEARS
        }
    ).withColumn("income_tier", F.expr(tier_label("median_hh_income")))
    labor = stack_vintages(
        {
            y: decode_columns(
                universe_filter(read(f"cbg_b23_{y}"), "B23025e1"),
                {**key, "labor_force": "B23025e2", "unemployed": "B23025e5"},
            )
            for y in YEARS
        }
    )
    housing = stack_vintages(
        {
            y: decode_columns(
                band_sums(read(f"cbg_b25_{y}"), [("rent_burdened_30_plus", ["B25070e9", "B25070e10"]), ("rent_severely_burdened", ["B25070e10"])]),
                {**key, "renter_hh_total": "B25070e1", "rent_burdened_30_plus": "rent_burdened_30_plus", "rent_severely_burdened": "rent_severely_burdened"},
            )
            for y in YEARS
        }
    )
    labor_housing = with_rate(
        with_rate(join_subjects(labor, housing), "unemployment_rate_pct", "unemployed", "labor_force"),
        "rent_burden_rate_pct",
        "rent_burdened_30_plus",
        "renter_hh_total",
    )
    health = stack_vintages(
        {
            y: decode_columns(
                band_sums(universe_filter(read(f"cbg_b27_{y}"), "B27010e1"), [("uninsured_working_age", ["B27010e17", "B27010e33"])]),
                {**key, "insurance_universe": "B27010e1", "uninsured_working_age": "uninsured_working_age"},
            )
            for y in YEARS
        }
    )
    health = with_rate(health, "uninsured_rate_pct", "uninsured_working_age", "insurance_universe")
    health = centroid_lookup(county_lookup(health, read("cbg_fips_codes")), read("cbg_geographic_data"), YEARS)
    joined = reliability_filter(join_topics([income, labor_housing, health.drop("insurance_universe")]))
    scored = joined.withColumn("score", F.expr(composite_score()))
    return scored.withColumn("adversity_score", F.col("score").cast("double")).withColumn(
        "risk_label", F.expr(risk_label("score"))
    ).select(*FACT_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_operators_compose_to_the_fact(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    by_ops = fact_by_operators(spark, folder)
    by_sql = jobs._fact(spark, folder)
    assert canonical(by_ops.collect()) == canonical(by_sql.collect())
    assert canonical(national_summary(by_ops).collect()) == canonical(national_summary(by_sql).collect())


def test_small_operators(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fact = jobs._fact(spark, folder)
    assert row_count(fact).first()[0] == fact.count()
    assert row_count(fact.where("false")).first()[0] == 0
    nulls = null_counts(fact, ["unemployment_rate_pct", "state"]).first()
    assert nulls["null_state"] == 0 and nulls["null_unemployment_rate_pct"] == fact.where("unemployment_rate_pct IS NULL").count()
    share = fact.agg(*label_share()).first()
    assert share["high_risk_cbg_count"] == fact.where("risk_label = 'High Risk'").count()
    rows = preview(fact, 3, [OUT_KEY, "acs_year"]).collect()
    assert [r[OUT_KEY] for r in rows] == sorted(r[OUT_KEY] for r in rows)
    counts = {r["survey_year"]: r["row_count"] for r in vintage_row_counts({2019: fact.where("acs_year = 2019"), 2020: fact.where("false")}).collect()}
    assert counts["2020"] == 0 and counts["2019"] > 0
