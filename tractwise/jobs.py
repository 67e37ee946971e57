"""Job entry points: one function per job, each taking a SparkSession and the
folder that holds the raw survey tables (``<folder>/<table>.parquet``).

Jobs that write tables use the session's catalog: the ``staging`` and
``marts`` namespaces, created under ``spark.sql.warehouse.dir`` when missing.
Jobs that only read the model build it as a lazy plan from the raw tables,
so Spark scans just the columns and rows the result needs.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.relational import stack_vintages
from .plans import areas, attribution, checks, cleaning, hotspots, households, marts, modeling, neighbourhoods, reliability, reports, staging
from .plans.refresh import FACT_SOURCES, full_refresh, refresh_summary, replace_vintage as replace_one_vintage
from .sources import (
    SourceTables,
    column_inventory as list_columns,
    current_table,
    delivery_mark,
    export_table,
    materialize_table,
    required_column_check as check_columns,
    series_prefixes as list_series,
    snapshot_tables,
    table_inventory as list_tables,
    vintage_schema_diff as diff_vintages,
)
from .session import checkpoint
from .sources.catalog import ensure_namespaces, namespace_location, table_exists
from .spec import DEFAULT_SPEC, KEY, MARTS_DB, OUT_KEY, SOURCE_TABLES, STAGING_DB, SUBJECTS, TOP_BRACKET_INCOME, YEAR, YEARS, subject_table

SUBJECT_TABLES = tuple(subject_table(s, y) for s in SUBJECTS for y in YEARS)

SMOTE_NEIGHBOURS = 5
FACT_SUBJECTS = ("b19", "b23", "b25", "b27")


def raw_tables(spark: SparkSession, source_dir: str) -> SourceTables:
    """The raw tables of a folder (``<folder>/<table>.parquet``)."""
    return SourceTables.parquet_folder(spark, source_dir)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as a lazy plan over the raw tables."""
    return spark.sql(marts.scored_fact_sql(marts.staging_queries(raw_tables(spark, source_dir))))


def _current(spark: SparkSession, source_dir: str, table: str) -> bool:
    """Whether a mart was built from the folder's files as they are now."""
    if not table_exists(spark, MARTS_DB, table):
        return False
    return current_table(spark, MARTS_DB, table, delivery_mark(raw_tables(spark, source_dir), FACT_SOURCES))


def _known_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact: read from its table where that is current, else as a lazy plan. Writes nothing."""
    return marts.read_fact(spark) if _current(spark, source_dir, marts.FACT_TABLE) else _fact(spark, source_dir)


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier-by-year summary, in the same way."""
    if _current(spark, source_dir, marts.SUMMARY_TABLE):
        return marts.read_summary(spark)
    return marts.national_summary(_known_fact(spark, source_dir))


def _staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The staging relations by name, without publishing views."""
    names = (staging.INCOME_VIEW, staging.LABOR_HOUSING_VIEW, staging.HEALTH_GEO_VIEW)
    return {n: spark.sql(f"SELECT * FROM {sql}") for n, sql in zip(names, marts.staging_queries(raw_tables(spark, source_dir)))}


# Ingest and catalog ---------------------------------------------------------

def snapshot_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the twelve raw tables into the staging namespace; row counts of the copies."""
    return snapshot_tables(raw_tables(spark, source_dir), SOURCE_TABLES, STAGING_DB)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each year's income table, the year as text."""
    return checks.source_row_counts(raw_tables(spark, source_dir), YEARS)


def table_inventory(spark: SparkSession, source_dir: str, pattern: str | None = None) -> DataFrame:
    """Tables of the staging and marts namespaces. Copies and marts that are missing are
    built first; those that exist are left alone."""
    missing = [t for t in SOURCE_TABLES if not table_exists(spark, STAGING_DB, t)]
    if missing:
        snapshot_tables(raw_tables(spark, source_dir), missing, STAGING_DB)
    if not table_exists(spark, MARTS_DB, marts.SUMMARY_TABLE) or not table_exists(spark, MARTS_DB, marts.FACT_TABLE):
        mart_national_summary(spark, source_dir)
    return list_tables(spark, pattern)


def column_inventory(spark: SparkSession, source_dir: str, table: str = "cbg_b25_2019", prefix: str = "") -> DataFrame:
    """Columns of one raw table in stored order, optionally one series only."""
    return list_columns(raw_tables(spark, source_dir).read(table), prefix)


def series_prefixes(spark: SparkSession, source_dir: str, table: str = "cbg_b19_2020") -> DataFrame:
    """Distinct six-character series codes among one table's columns."""
    return list_series(raw_tables(spark, source_dir).read(table))


def vintage_schema_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns present in only one of the two years' tables, per subject."""
    src = raw_tables(spark, source_dir)
    by_subject = {s: {y: src.columns(subject_table(s, y)) for y in YEARS} for s in SUBJECTS}
    return diff_vintages(by_subject, spark)


def required_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each source table has every column the build reads; raises on a gap."""
    return check_columns(raw_tables(spark, source_dir), DEFAULT_SPEC.required_columns(), strict=True)


# Staging --------------------------------------------------------------------

def stg_income_brackets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income bands and tier per inhabited block group and year (a view)."""
    return staging.stg_income_brackets(raw_tables(spark, source_dir))


def stg_labor_housing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unemployment and rent burden rates per block group and year (a view)."""
    return staging.stg_labor_housing(raw_tables(spark, source_dir))


def stg_health_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uninsured rate with state, county and centroid (a view)."""
    return staging.stg_health_geo(raw_tables(spark, source_dir))


def income_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged block groups per income tier and year, repeats included."""
    return checks.income_tier_distribution(_staged(spark, source_dir)[staging.INCOME_VIEW])


def null_median_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged income rows whose median household income is missing."""
    return checks.null_median_count(_staged(spark, source_dir)[staging.INCOME_VIEW])


def labor_housing_rate_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, exact unweighted means of the unemployment and rent burden rates."""
    return checks.labor_housing_rate_means(_staged(spark, source_dir)[staging.LABOR_HOUSING_VIEW])


def health_rate_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the exact unweighted mean uninsured rate of geo-matched rows."""
    return checks.health_rate_means(_staged(spark, source_dir)[staging.HEALTH_GEO_VIEW])


def state_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct states covered by the staged health and geography rows."""
    return checks.state_coverage(_staged(spark, source_dir)[staging.HEALTH_GEO_VIEW])


def custom_income_tiers(spark: SparkSession, source_dir: str, cuts=DEFAULT_SPEC.tier_cuts, labels=DEFAULT_SPEC.tier_labels) -> DataFrame:
    """Staged rows re-banded with chosen cut points and labels."""
    return reports.custom_income_tiers(_staged(spark, source_dir)[staging.INCOME_VIEW], cuts, labels)


# Marts ----------------------------------------------------------------------

def mart_block_group_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check columns, publish the staging views and replace the fact table."""
    src = raw_tables(spark, source_dir)
    check_columns(src, DEFAULT_SPEC.required_columns(), strict=True)
    staging.publish_staging(src, DEFAULT_SPEC, STAGING_DB)
    return marts.write_fact(marts.build_fact(spark, DEFAULT_SPEC, STAGING_DB), MARTS_DB, delivery_mark(src, FACT_SOURCES))


def clean_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact from cleaned sources, one row per block group and year; source rows
    that can't be resolved go to a quarantine table."""
    tables = cleaning.clean_tables(raw_tables(spark, source_dir), FACT_SUBJECTS)
    return cleaning.write_clean_fact(cleaning.clean_fact(tables))


def mart_national_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the fact table, then the tier-by-year summary built from it."""
    fact = mart_block_group_fact(spark, source_dir)
    return marts.write_summary(marts.national_summary(fact), MARTS_DB, delivery_mark(raw_tables(spark, source_dir), FACT_SOURCES))


def labor_by_bracket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the labor topic mart: unemployment measures per income tier and year."""
    return marts.write_topic_mart(_known_fact(spark, source_dir), "labor", MARTS_DB)


def housing_by_bracket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the housing topic mart: rent burden measures per income tier and year."""
    return marts.write_topic_mart(_known_fact(spark, source_dir), "housing", MARTS_DB)


def health_by_bracket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the health topic mart: uninsured measures per income tier and year."""
    return marts.write_topic_mart(_known_fact(spark, source_dir), "health", MARTS_DB)


def state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the state mart: the tier-by-year summary split by state."""
    return materialize_table(marts.state_summary(_known_fact(spark, source_dir)), MARTS_DB, marts.STATE_SUMMARY_TABLE)


def poverty_by_bracket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the poverty mart: poverty measures of the fact per income tier and year."""
    fact = _known_fact(spark, source_dir)
    poverty = spark.sql(staging.poverty_sql(raw_tables(spark, source_dir), DEFAULT_SPEC))
    return materialize_table(marts.poverty_by_bracket(fact, poverty), MARTS_DB, marts.POVERTY_TABLE)


def owner_cost_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner households with housing costs of 30% of income or more, per income tier and year."""
    return households.owner_cost_burden(raw_tables(spark, source_dir))


def income_gini(spark: SparkSession, source_dir: str, top_income: float = TOP_BRACKET_INCOME) -> DataFrame:
    """Estimated Gini index of household income per block group and year."""
    return households.income_gini(raw_tables(spark, source_dir), top_income=top_income)


def neighbourhood_scores(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    """Each block group's score beside that of the k block groups nearest to it."""
    return neighbourhoods.neighbourhood_scores(_known_fact(spark, source_dir), k)


def risk_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margins of error of every fact row's rates and score, and whether its label is certain."""
    return reliability.risk_reliability(raw_tables(spark, source_dir))


def _clean_fact(spark: SparkSession, source_dir: str, cells: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The cleaned fact as a lazy plan, with further survey cells."""
    return cleaning.clean_fact(cleaning.clean_views(raw_tables(spark, source_dir), FACT_SUBJECTS), cells)


def area_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled rates and median income of tracts, counties, states and the nation."""
    return areas.area_rollup(_clean_fact(spark, source_dir, areas.ROLLUP_CELLS))


def significant_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per county, whether each rate changed between the years by more than its margin of error."""
    return areas.significant_changes(_clean_fact(spark, source_dir, areas.CHANGE_CELLS))


def score_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank correlation of the score with measured poverty, per state and for the nation."""
    tables = cleaning.clean_views(raw_tables(spark, source_dir))
    return areas.score_validation(cleaning.clean_fact(tables), spark.sql(staging.poverty_sql(tables)))


def high_risk_clusters(spark: SparkSession, source_dir: str, link_km: float = 5.0) -> DataFrame:
    """The connected areas that high-risk block groups form on the map, with their size."""
    return hotspots.high_risk_clusters(_clean_fact(spark, source_dir), link_km)


def high_risk_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block groups that became or ceased to be high-risk, by the cause of the change."""
    tables = cleaning.clean_views(raw_tables(spark, source_dir), FACT_SUBJECTS)
    surveyed = stack_vintages({y: tables.read(subject_table("b19", y)).select(F.col(KEY).alias(OUT_KEY)) for y in YEARS})
    return hotspots.high_risk_drivers(cleaning.clean_fact(tables), surveyed)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot, check, stage and write both marts; the summary of the run."""
    return full_refresh(raw_tables(spark, source_dir), DEFAULT_SPEC)


def replace_vintage(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Rebuild one year of the fact table from that year's tables; the whole table
    afterwards. Other years stay as they are. Without a fact table, one is built first."""
    if not table_exists(spark, MARTS_DB, marts.FACT_TABLE):
        mart_block_group_fact(spark, source_dir)
    return replace_one_vintage(raw_tables(spark, source_dir), year, DEFAULT_SPEC)


def summary_refresh(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Take in a new delivery of one year: replace it in the fact table and in the
    summary, reading no other year; the whole summary afterwards."""
    return refresh_summary(raw_tables(spark, source_dir), year, DEFAULT_SPEC)


def export_fact(
    spark: SparkSession,
    source_dir: str,
    parquet_path: str | None = None,
    csv_path: str | None = None,
    sample_fraction: float | None = 0.05,
) -> DataFrame:
    """Export the fact as Parquet (and a CSV sample); the Parquet read back.

    Without paths, exports go to an ``exports`` folder beside the marts.
    """
    fact = mart_block_group_fact(spark, source_dir)
    base = f"{namespace_location(spark, MARTS_DB)}/exports"
    return export_table(
        fact,
        parquet_path or f"{base}/{marts.FACT_TABLE}",
        csv_path or f"{base}/{marts.FACT_TABLE}_sample_csv",
        sample_fraction,
    )


# Checks and reports ---------------------------------------------------------

def fact_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few rows of the written fact table, which is built first where it is not current."""
    current = _current(spark, source_dir, marts.FACT_TABLE)
    return (marts.read_fact(spark) if current else mart_block_group_fact(spark, source_dir)).limit(n)


def relation_preview(
    spark: SparkSession, source_dir: str, relation: str = "cbg_b19_2019", n: int = 5, year: int | None = None
) -> DataFrame:
    """A few rows of a source table, staging view or mart; a year selects rows of views and marts."""
    if relation in SOURCE_TABLES:
        return raw_tables(spark, source_dir).read(relation).limit(n)
    views, built = _staged(spark, source_dir), {marts.FACT_TABLE: _known_fact, marts.SUMMARY_TABLE: _summary}
    if relation not in views and relation not in built:
        raise ValueError(f"no relation {relation!r}; choose one of {sorted([*SOURCE_TABLES, *views, *built])}")
    rows = views[relation] if relation in views else built[relation](spark, source_dir)
    return (rows if year is None else rows.where(rows[YEAR] == year)).limit(n)


def quality_report(spark: SparkSession, source_dir: str, least_rows: int = 1) -> DataFrame:
    """Pass or fail of every check of a load and build, with the number found."""
    views, fact = _staged(spark, source_dir), _known_fact(spark, source_dir)
    income, health = views[staging.INCOME_VIEW], views[staging.HEALTH_GEO_VIEW]
    return checks.quality_report(
        raw_tables(spark, source_dir), income, health, fact, marts.national_summary(fact), DEFAULT_SPEC, least_rows
    )


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per risk label and year."""
    return checks.risk_distribution(_known_fact(spark, source_dir))


def relation_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three staging views and the fact."""
    return checks.relation_row_counts({**_staged(spark, source_dir), marts.FACT_TABLE: _known_fact(spark, source_dir)})


def row_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per year at each step from the raw income table to the fact."""
    return checks.row_funnel(raw_tables(spark, source_dir), DEFAULT_SPEC)


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block groups listed more than once per subject table, repeats told from revisions."""
    return checks.duplicate_key_audit(raw_tables(spark, source_dir), SUBJECT_TABLES)


def key_format_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rows with malformed block-group keys aside; valid and quarantined counts per table."""
    return checks.key_format_quarantine(raw_tables(spark, source_dir), SUBJECT_TABLES, STAGING_DB)


def geography_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insurance rows the county or centroid lookup drops, per year and reason."""
    return checks.geography_match_audit(raw_tables(spark, source_dir), DEFAULT_SPEC)


def custom_weight_scores(spark: SparkSession, source_dir: str, terms=DEFAULT_SPEC.score_terms, threshold=DEFAULT_SPEC.risk_threshold) -> DataFrame:
    """Every fact row re-scored with chosen maxima, weights and threshold."""
    return reports.custom_weight_scores(_known_fact(spark, source_dir), terms, threshold)


def year_comparison(spark: SparkSession, source_dir: str, years=YEARS) -> DataFrame:
    """Each income tier's summary measures for the chosen years side by side."""
    return reports.year_comparison(_summary(spark, source_dir), years)


def tier_disparity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest against highest income tier per measure and year, with their ratio."""
    return reports.tier_disparity(_summary(spark, source_dir))


def high_risk_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and high-risk rows per year, and the change in high-risk count."""
    return reports.high_risk_growth(_known_fact(spark, source_dir))


def baseline_table(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    """One year's tier table with dollar and percent strings."""
    return reports.baseline_table(_summary(spark, source_dir), year)


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct states, years covered and the overall high-risk share of the fact."""
    return reports.coverage_summary(_known_fact(spark, source_dir))


def risk_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block groups counted by their risk label in 2019 against 2020."""
    return reports.risk_transitions(_known_fact(spark, source_dir), YEARS)


def summary_display(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tier-by-year summary as displayed, ordered by year and mean income."""
    return reports.summary_display(_summary(spark, source_dir))


# Classifier -------------------------------------------------------------------

def _feature_split(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Feature rows with their train/test side, saved once for reuse."""
    features = modeling.risk_features(_known_fact(spark, source_dir))
    return checkpoint(modeling.stratified_split(features, 0.2, seed))


def risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier features and the 0/1 label of every fact row."""
    return modeling.risk_features(_known_fact(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test side of every feature row, stratified, block groups kept whole."""
    features = modeling.risk_features(_known_fact(spark, source_dir))
    return modeling.stratified_split(features, test_fraction, seed).select("census_block_group", "acs_year", "label", "split")


def smote_oversample(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The training side with synthetic high-risk rows up to equal label counts."""
    train = _feature_split(spark, source_dir).where("split = 'train'")
    return modeling.smote_oversample(train, modeling.FEATURES, k, seed)


def random_forest_cv(spark: SparkSession, source_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold cross-validated AUC of the random forest on the training side."""
    train = _feature_split(spark, source_dir).where("split = 'train'")
    return modeling.random_forest_cv(train, folds, 5, seed)


def risk_model(spark: SparkSession, source_dir: str, split: DataFrame, seed: int = 42) -> PipelineModel:
    """The forest fitted on the oversampled training side of ``split``.

    It is trained once per delivery and settings and kept in a ``models`` folder beside
    the marts, so evaluation, scoring and attribution use the same one.
    """
    ensure_namespaces(spark, [MARTS_DB])
    settings = delivery_mark(raw_tables(spark, source_dir), FACT_SOURCES), seed, SMOTE_NEIGHBOURS, modeling.FEATURES
    name = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
    path = f"{namespace_location(spark, MARTS_DB)}/models/risk_forest-{name}"
    return modeling.saved_model(spark, path, lambda: modeling.train_holdout_model(split, SMOTE_NEIGHBOURS, seed))


def holdout_evaluation(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """The risk model measured on the test side."""
    split = _feature_split(spark, source_dir, seed)
    return modeling.holdout_evaluation(split, risk_model(spark, source_dir, split, seed))


def risk_scoring(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """High-risk probability and predicted label of every fact row."""
    split = _feature_split(spark, source_dir, seed)
    return modeling.risk_scoring(split.drop("split"), risk_model(spark, source_dir, split, seed))


def feature_attribution(spark: SparkSession, source_dir: str, background_size: int = 100, seed: int = 42) -> DataFrame:
    """Shapley contribution of each feature to each test row's probability."""
    split = _feature_split(spark, source_dir, seed)
    background = modeling.background_sample(split.where("split = 'train'"), background_size, seed)
    model = risk_model(spark, source_dir, split, seed)
    return attribution.feature_attribution(model, split.where("split = 'test'"), background, modeling.FEATURES)


# DuckDB statements of the metadata jobs with their default arguments, used
# by the tests; DuckDB lists view columns in information_schema.
_DUCKDB_TYPE_NAME = "CASE lower(data_type) WHEN 'varchar' THEN 'string' ELSE lower(data_type) END"

COLUMN_INVENTORY_DUCKDB = f"""SELECT CAST(ordinal_position AS INTEGER) AS ordinal_position, column_name,
  {_DUCKDB_TYPE_NAME} AS data_type
FROM information_schema.columns
WHERE table_name = 'cbg_b25_2019'
ORDER BY ordinal_position"""

SERIES_PREFIXES_DUCKDB = """SELECT DISTINCT substr(column_name, 1, 6) AS series_prefix
FROM information_schema.columns
WHERE table_name = 'cbg_b19_2020' AND column_name <> 'CENSUS_BLOCK_GROUP'
ORDER BY series_prefix"""

VINTAGE_SCHEMA_DIFF_DUCKDB = """WITH cols AS (
  SELECT substr(table_name, 5, 3) AS subject, right(table_name, 4) AS year, column_name
  FROM information_schema.columns
  WHERE regexp_full_match(table_name, 'cbg_b(17|19|23|25|27)_(2019|2020)')
)
SELECT subject, column_name, bool_or(year = '2019') AS present_2019, bool_or(year = '2020') AS present_2020
FROM cols GROUP BY subject, column_name HAVING count(DISTINCT year) = 1
ORDER BY subject, column_name"""
