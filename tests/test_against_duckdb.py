"""Each job's rows equal a DuckDB statement of the same result over the raw
tables, compared as multisets, at two scales and on the dirty copy."""

import os

import pytest

from table_compare import canonical, duckdb_over
from tractwise import jobs
from tractwise.plans import areas, checks, cleaning, hotspots, households, marts, neighbourhoods, reliability, reports, staging

CASES = {
    "stg_income_brackets": (jobs.stg_income_brackets, staging.STG_INCOME_BRACKETS_DUCKDB),
    "stg_labor_housing": (jobs.stg_labor_housing, staging.STG_LABOR_HOUSING_DUCKDB),
    "stg_health_geo": (jobs.stg_health_geo, staging.STG_HEALTH_GEO_DUCKDB),
    "mart_block_group_fact": (jobs.mart_block_group_fact, marts.MART_BLOCK_GROUP_FACT_DUCKDB),
    "mart_national_summary": (jobs.mart_national_summary, marts.MART_NATIONAL_SUMMARY_DUCKDB),
    "clean_fact_build": (jobs.clean_fact_build, cleaning.CLEAN_FACT_DUCKDB),
    "neighbourhood_scores": (jobs.neighbourhood_scores, neighbourhoods.NEIGHBOURHOOD_SCORES_DUCKDB),
    "risk_reliability": (jobs.risk_reliability, reliability.RISK_RELIABILITY_DUCKDB),
    "area_rollup": (jobs.area_rollup, areas.AREA_ROLLUP_DUCKDB),
    "significant_changes": (jobs.significant_changes, areas.SIGNIFICANT_CHANGES_DUCKDB),
    "score_validation": (jobs.score_validation, areas.SCORE_VALIDATION_DUCKDB),
    "high_risk_clusters": (jobs.high_risk_clusters, hotspots.HIGH_RISK_CLUSTERS_DUCKDB),
    "high_risk_drivers": (jobs.high_risk_drivers, hotspots.HIGH_RISK_DRIVERS_DUCKDB),
    "full_refresh_run": (jobs.full_refresh_run, marts.MART_NATIONAL_SUMMARY_DUCKDB),
    "replace_vintage": (jobs.replace_vintage, marts.MART_BLOCK_GROUP_FACT_DUCKDB),
    "export_fact": (jobs.export_fact, marts.MART_BLOCK_GROUP_FACT_DUCKDB),
    "labor_by_bracket": (jobs.labor_by_bracket, marts.LABOR_BY_BRACKET_DUCKDB),
    "housing_by_bracket": (jobs.housing_by_bracket, marts.HOUSING_BY_BRACKET_DUCKDB),
    "health_by_bracket": (jobs.health_by_bracket, marts.HEALTH_BY_BRACKET_DUCKDB),
    "state_summary": (jobs.state_summary, marts.MART_STATE_SUMMARY_DUCKDB),
    "poverty_by_bracket": (jobs.poverty_by_bracket, marts.POVERTY_BY_BRACKET_DUCKDB),
    "owner_cost_burden": (jobs.owner_cost_burden, households.OWNER_COST_BURDEN_DUCKDB),
    "income_tier_distribution": (jobs.income_tier_distribution, checks.INCOME_TIER_DISTRIBUTION_DUCKDB),
    "null_median_count": (jobs.null_median_count, checks.NULL_MEDIAN_COUNT_DUCKDB),
    "labor_housing_rate_means": (jobs.labor_housing_rate_means, checks.LABOR_HOUSING_RATE_MEANS_DUCKDB),
    "health_rate_means": (jobs.health_rate_means, checks.HEALTH_RATE_MEANS_DUCKDB),
    "state_coverage": (jobs.state_coverage, checks.STATE_COVERAGE_DUCKDB),
    "risk_distribution": (jobs.risk_distribution, checks.RISK_DISTRIBUTION_DUCKDB),
    "relation_row_counts": (jobs.relation_row_counts, checks.RELATION_ROW_COUNTS_DUCKDB),
    "row_funnel": (jobs.row_funnel, checks.ROW_FUNNEL_DUCKDB),
    "source_row_counts": (jobs.source_row_counts, checks.SOURCE_ROW_COUNTS_DUCKDB),
    "duplicate_key_audit": (jobs.duplicate_key_audit, checks.DUPLICATE_KEY_AUDIT_DUCKDB),
    "key_format_quarantine": (jobs.key_format_quarantine, checks.KEY_FORMAT_QUARANTINE_DUCKDB),
    "geography_match_audit": (jobs.geography_match_audit, checks.GEOGRAPHY_MATCH_AUDIT_DUCKDB),
    "snapshot_sources": (jobs.snapshot_sources, checks.SNAPSHOT_SOURCES_DUCKDB),
    "year_comparison": (jobs.year_comparison, reports.YEAR_COMPARISON_DUCKDB),
    "tier_disparity": (jobs.tier_disparity, reports.TIER_DISPARITY_DUCKDB),
    "high_risk_growth": (jobs.high_risk_growth, reports.HIGH_RISK_GROWTH_DUCKDB),
    "baseline_table": (jobs.baseline_table, reports.BASELINE_TABLE_DUCKDB),
    "coverage_summary": (jobs.coverage_summary, reports.COVERAGE_SUMMARY_DUCKDB),
    "risk_transitions": (jobs.risk_transitions, reports.RISK_TRANSITIONS_DUCKDB),
    "summary_display": (jobs.summary_display, reports.SUMMARY_DISPLAY_DUCKDB),
    "custom_weight_scores": (jobs.custom_weight_scores, reports.CUSTOM_WEIGHT_SCORES_DUCKDB),
    "custom_income_tiers": (jobs.custom_income_tiers, reports.CUSTOM_INCOME_TIERS_DUCKDB),
    "column_inventory": (jobs.column_inventory, jobs.COLUMN_INVENTORY_DUCKDB),
    "series_prefixes": (jobs.series_prefixes, jobs.SERIES_PREFIXES_DUCKDB),
    "vintage_schema_diff": (jobs.vintage_schema_diff, jobs.VINTAGE_SCHEMA_DIFF_DUCKDB),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = canonical(df.collect())
    con = duckdb_over(folder)
    want = canonical(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
    assert len(df.columns) == len(con.execute(sql).description)
