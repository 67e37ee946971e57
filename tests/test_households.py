"""Income inequality, previews and the quality report, against direct computation."""

import os

import pytest
from builders import income_row, write_sources

from tractwise import jobs
from tractwise.spec import BRACKET_INCOMES, TOP_BRACKET_INCOME


def test_gini_equals_all_pairs(spark, tmp_path):
    cells = {"a": [3, 0, 5, None, 2] + [1] * 10 + [7], "b": [0] * 15 + [9], "c": [0] * 16}
    rows = [income_row(k, 10, 30000, v) for k, v in cells.items()] + [income_row("d", 0, None, [4] * 16)]
    found = jobs.income_gini(spark, write_sources(str(tmp_path / "s"), b19={2019: rows, 2020: rows[:1] * 2})).collect()
    people = [x for x, n in zip([*BRACKET_INCOMES, TOP_BRACKET_INCOME], cells["a"]) for _ in range(n or 0)]
    expected = sum(abs(x - y) for x in people for y in people) / (2 * len(people) * sum(people))
    assert sorted((r[0], r[1]) for r in found) == [("a", 2019), ("a", 2020), ("a", 2020), ("b", 2019), ("c", 2019)]
    values = {r[0]: r.gini for r in found}
    assert values["a"] == pytest.approx(expected) and values["b"] == 0 and values["c"] is None


def test_preview_shows_rows_of_the_relation(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw = jobs.raw_tables(spark, folder).read("cbg_b19_2019")
    shown = jobs.relation_preview(spark, folder)
    assert shown.columns == raw.columns and shown.count() == 5 and shown.exceptAll(raw).count() == 0
    fact = jobs.relation_preview(spark, folder, "mart_block_group_fact", n=7, year=2020).collect()
    assert len(fact) == 7 and {r.acs_year for r in fact} == {2020}
    with pytest.raises(ValueError):
        jobs.relation_preview(spark, folder, "unknown")


def test_quality_report_counts_and_judges(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    report = {r.check_name: (r.observed, r.passed) for r in jobs.quality_report(spark, folder).collect()}
    fact = jobs.relation_preview(spark, folder, "mart_block_group_fact", n=10**9).toPandas()
    repeated = int((fact.groupby(["census_block_group", "acs_year"]).size() > 1).sum())
    outside = int(((fact.adversity_score < 0) | (fact.adversity_score > 100)).sum())
    assert len(report) == 9 and report["fact_rows"] == (len(fact), True) and report["summary_difference"] == (0, True)
    assert report["repeated_keys"] == (repeated, repeated == 0) and report["scores_out_of_range"] == (outside, outside == 0)
    empty = {r.check_name: (r.observed, r.passed) for r in jobs.quality_report(spark, write_sources(str(tmp_path / "e"))).collect()}
    assert empty.keys() == report.keys() and not empty["fact_rows"][1] and empty["repeated_keys"] == (0, True)
