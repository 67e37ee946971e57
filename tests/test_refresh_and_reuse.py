"""Deliveries taken in year by year, tables reused while they are current, one trained
model for all its uses, and reports that leave published views alone."""

import os

import pytest
from pyspark.sql import functions as F

from table_compare import canonical
from tractwise import jobs
from tractwise.plans import marts
from tractwise.sources import SourceTables, delivery_mark
from tractwise.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def folders(data_dir):
    return os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")


def rows(df):
    return canonical(df.collect())


def test_summary_follows_a_new_delivery(spark, folders):
    first, other = folders
    jobs.mart_national_summary(spark, first)
    fact, summary = marts.read_fact(spark), rows(marts.read_summary(spark))
    before = fact.count()
    refreshed = rows(jobs.summary_refresh(spark, other, 2020))
    assert refreshed == rows(marts.national_summary(marts.read_fact(spark)))
    assert [r for r in refreshed if r[1] == 2019] == [r for r in summary if r[1] == 2019]
    assert refreshed != summary
    assert rows(jobs.summary_refresh(spark, other, 2020)) == refreshed
    assert fact.count() == before  # a frame from before keeps its rows
    assert jobs._current(spark, first, marts.FACT_TABLE) is False


def test_previews_and_listings_reuse_current_tables(spark, folders, monkeypatch):
    first, other = folders
    jobs.mart_national_summary(spark, first)
    jobs.table_inventory(spark, first)

    def refuse(*_, **__):
        raise AssertionError("nothing is to be written")

    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.saveAsTable", refuse)
    preview = jobs.fact_preview(spark, first, 7).collect()
    assert len(preview) == 7 and {tuple(r) for r in preview} <= {tuple(r) for r in marts.read_fact(spark).collect()}
    assert jobs.table_inventory(spark, first, "mart_national%").count() == 1
    with pytest.raises(AssertionError, match="nothing is to be written"):
        jobs.fact_preview(spark, other)


def test_reports_leave_published_views_alone(spark, folders):
    first, other = folders
    jobs.stg_income_brackets(spark, first)
    published = spark.table("staging.stg_income_brackets").count()
    for report in (jobs.risk_distribution, jobs.year_comparison, jobs.income_tier_distribution, jobs.row_funnel, jobs.quality_report):
        report(spark, other).collect()
    assert spark.table("staging.stg_income_brackets").count() == published


def test_a_changed_file_changes_the_mark(spark, scratch):
    path = os.path.join(scratch, "marked", "t.parquet")
    tables = SourceTables.parquet_folder(spark, os.path.dirname(path))
    spark.range(3).coalesce(1).write.parquet(path)
    mark = delivery_mark(tables, ["t"])
    assert delivery_mark(tables, ["t"]) == mark
    spark.range(1).write.mode("append").parquet(path)
    assert delivery_mark(tables, ["t"]) != mark


def test_features_and_required_columns(spark, folders):
    first, _ = folders
    fact = jobs._fact(spark, first).collect()
    expected = [
        (r["census_block_group"], r["acs_year"], r["median_hh_income"], r["hh_under_25k"] / r["hh_total"], int(r["risk_label"] == "High Risk"))
        for r in fact
    ]
    found = jobs.risk_features(spark, first).withColumn("income", F.round(F.expm1("log_median_income")).cast("long"))
    columns = ["census_block_group", "acs_year", "income", "pct_under_25k", "label"]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(expected)
    listed = {(r[0], r[1]) for r in jobs.required_column_check(spark, first).collect()}
    assert listed == {(t, c) for t, columns in DEFAULT_SPEC.required_columns().items() for c in columns}
