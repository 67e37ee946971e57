"""Sinks and the catalog: snapshots, listings, the column check that stops a
build, reruns that never double rows, one-vintage replacement, exports and
the key quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from builders import income_row, write_sources
from tractwise import jobs
from tractwise.plans import checks, marts
from tractwise.sources import MissingColumnsError, SourceTables, read_csv_export
from tractwise.spec import SOURCE_TABLES


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_copies_whole_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = {r["table_name"]: r["row_count"] for r in jobs.snapshot_sources(spark, folder).collect()}
    assert set(counts) == set(SOURCE_TABLES)
    raw = SourceTables.parquet_folder(spark, folder)
    for name in SOURCE_TABLES:
        copy = spark.table(f"staging.{name}")
        assert counts[name] == raw.read(name).count()
        assert copy.schema == raw.read(name).schema
    again = {r["table_name"]: r["row_count"] for r in jobs.snapshot_sources(spark, folder).collect()}
    assert again == counts
    assert rows_of(spark.table("staging.cbg_b19_2019")) == rows_of(raw.read("cbg_b19_2019"))


def test_table_inventory_pattern_ignores_case(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    everything = {(r[0], r[1]) for r in jobs.table_inventory(spark, folder).collect()}
    assert {("staging", n) for n in SOURCE_TABLES} <= everything
    assert {("marts", "mart_block_group_fact"), ("marts", "mart_national_summary")} <= everything
    from tractwise.sources import table_inventory

    upper = rows_of(table_inventory(spark, "CBG_B19%"))
    lower = rows_of(table_inventory(spark, "cbg_b19%"))
    assert upper == lower == [("staging", "cbg_b19_2019"), ("staging", "cbg_b19_2020")]
    summaries = rows_of(table_inventory(spark, "MART_%_SUMMARY"))
    assert ("marts", "mart_national_summary") in summaries
    assert all(ns == "marts" and n.startswith("mart_") and n.endswith("_summary") for ns, n in summaries)
    assert ("marts", "mart_block_group_fact") not in summaries


def test_column_listings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    cols = jobs.column_inventory(spark, folder, "cbg_b25_2019", "B25070").collect()
    assert len(cols) == 22 and all(c["column_name"].startswith("B25070") for c in cols)
    assert [c["ordinal_position"] for c in cols] == sorted(c["ordinal_position"] for c in cols)
    assert jobs.column_inventory(spark, folder, "cbg_b25_2019", "b25070").count() == 0
    first = jobs.column_inventory(spark, folder, "cbg_b19_2019", "").first()
    assert (first["ordinal_position"], first["column_name"], first["data_type"]) == (1, "CENSUS_BLOCK_GROUP", "string")
    assert [r[0] for r in jobs.series_prefixes(spark, folder, "cbg_b19_2020").collect()] == [
        "B19001", "B19013", "B19025", "B19049", "B19301"
    ]
    assert [r[0] for r in jobs.series_prefixes(spark, folder, "cbg_b19_2019").collect()] == [
        "B19001", "B19013", "B19025", "B19301"
    ]
    diff = jobs.vintage_schema_diff(spark, folder).collect()
    assert {(r["subject"], r["column_name"], r["present_2019"], r["present_2020"]) for r in diff} == {
        ("b19", f"B19049e{i}", False, True) for i in range(1, 6)
    }


def test_missing_column_stops_the_build(spark, data_dir, scratch):
    good = os.path.join(data_dir, "sf0.001")
    before = jobs.mart_block_group_fact(spark, good).count()
    broken = os.path.join(scratch, "broken_sources")
    write_sources(broken, b19={2019: [income_row("010010000011", 100, 50000)]}, counties=[("A", "1", "001", "X")])
    # Drop the median from one income table.
    raw = SourceTables.parquet_folder(spark, broken)
    raw.read("cbg_b19_2020").drop("B19013e1").write.mode("overwrite").parquet(os.path.join(scratch, "tmp_b19"))
    spark.read.parquet(os.path.join(scratch, "tmp_b19")).write.mode("overwrite").parquet(raw.path("cbg_b19_2020"))
    with pytest.raises(MissingColumnsError) as err:
        jobs.required_column_check(spark, broken)
    assert "cbg_b19_2020: B19013e1" in str(err.value)
    with pytest.raises(MissingColumnsError):
        jobs.full_refresh_run(spark, broken)
    assert marts.read_fact(spark).count() == before


def test_rerun_never_doubles_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    first = rows_of(jobs.full_refresh_run(spark, folder))
    fact_rows = marts.read_fact(spark).count()
    second = rows_of(jobs.full_refresh_run(spark, folder))
    assert first == second
    assert marts.read_fact(spark).count() == fact_rows
    summary = spark.table("marts.mart_national_summary")
    assert summary.agg(F.sum("cbg_count")).first()[0] == fact_rows
    assert summary.where("high_risk_cbg_count + low_risk_cbg_count != cbg_count").count() == 0


def test_replace_vintage_touches_one_year(spark, data_dir):
    from tractwise.plans.refresh import replace_vintage

    base = os.path.join(data_dir, "sf0.01")
    other = os.path.join(data_dir, "odd")
    jobs.mart_block_group_fact(spark, base)
    old_2019 = rows_of(marts.read_fact(spark).where("acs_year = 2019"))
    replace_vintage(SourceTables.parquet_folder(spark, other), 2020)
    replace_vintage(SourceTables.parquet_folder(spark, other), 2020)
    after = marts.read_fact(spark)
    assert rows_of(after.where("acs_year = 2019")) == old_2019
    want_2020 = rows_of(jobs._fact(spark, other).where("acs_year = 2020"))
    assert rows_of(after.where("acs_year = 2020")) == want_2020


def test_export_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    pq_path, csv_path = os.path.join(scratch, "export_pq"), os.path.join(scratch, "export_csv")
    back = jobs.export_fact(spark, folder, pq_path, csv_path, 0.3)
    fact = marts.read_fact(spark)
    assert back.schema == fact.schema
    assert rows_of(back) == rows_of(fact)
    sample = read_csv_export(fact.schema, spark, csv_path)
    assert 0 < sample.count() < fact.count()
    assert sample.where(F.length("census_block_group") != 12).count() == 0
    assert sample.exceptAll(fact).count() == 0


def test_quarantine_matches_counts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = {r["table_name"]: r for r in jobs.key_format_quarantine(spark, folder).collect()}
    written = spark.table(f"staging.{checks.QUARANTINE_TABLE}")
    per_table = {r["table_name"]: r["count"] for r in written.groupBy("table_name").count().collect()}
    assert sum(r["quarantined_rows"] for r in counts.values()) > 0
    for name, r in counts.items():
        assert r["valid_rows"] + r["quarantined_rows"] == r["total_rows"]
        assert per_table.get(name, 0) == r["quarantined_rows"]
    assert written.where(F.col("CENSUS_BLOCK_GROUP").rlike("^[0-9]{12}$")).count() == 0


def test_restart_after_a_stop_converges(spark, data_dir):
    from table_compare import canonical, duckdb_over

    target, other = os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")
    # A run over other inputs finished, then a run over the target stopped
    # right after its snapshot: staging and marts now disagree.
    jobs.full_refresh_run(spark, other).collect()
    jobs.snapshot_sources(spark, target).collect()
    summary = jobs.full_refresh_run(spark, target)
    want = duckdb_over(target).execute(marts.MART_NATIONAL_SUMMARY_DUCKDB).fetchall()
    assert canonical(summary.collect()) == canonical(want)
    fact_want = duckdb_over(target).execute(marts.MART_BLOCK_GROUP_FACT_DUCKDB).fetchall()
    assert canonical(marts.read_fact(spark).collect()) == canonical(fact_want)
    raw = SourceTables.parquet_folder(spark, target)
    assert spark.table("staging.cbg_b27_2020").count() == raw.read("cbg_b27_2020").count()
