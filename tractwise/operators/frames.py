"""The model's operators on DataFrames.

The staging views and marts are SQL built from the same expressions; these
functions expose each step on its own so that other survey tables, years or
cell lists can be modelled the same way. All keep to built-in expressions,
so every step stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exact_mean, null_safe_sum, q, rate_pct, share_pct
from ..spec import HIGH_RISK, KEY, OUT_KEY, YEAR
from .relational import county_key_sql, fits_broadcast

JOIN_KEYS = (OUT_KEY, YEAR)


def decode_columns(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Select coded cells under readable names (``{name: code}``), after ``keep``."""
    return df.select(*[F.col(q(c)) for c in keep], *[F.col(q(code)).alias(name) for name, code in mapping.items()])


def band_sums(df: DataFrame, bands: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Add one column per band: the sum of its cells, a missing cell counting as 0."""
    return df.select("*", *[F.expr(null_safe_sum(cells)).alias(name) for name, cells in bands])


def universe_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose universe is above 0 (which also drops a missing universe)."""
    return df.where(F.col(q(column)) > 0)


def reliability_filter(
    df: DataFrame, min_households: int = 50, median: str = "median_hh_income", households: str = "hh_total"
) -> DataFrame:
    """Rows with a known median and strictly more than ``min_households`` households."""
    return df.where(F.col(median).isNotNull() & (F.col(households) > int(min_households)))


def with_rate(df: DataFrame, name: str, numerator: str, denominator: str, places: int = 2) -> DataFrame:
    """Add ``100 * numerator / denominator``, exact and half-up, as a double."""
    return df.withColumn(name, F.expr(rate_pct(q(numerator), q(denominator), places)).cast("double"))


def join_subjects(left: DataFrame, right: DataFrame, keys: Sequence[str] = JOIN_KEYS) -> DataFrame:
    """Inner join of two subjects of the same vintage; repeated keys multiply."""
    return left.join(right, list(keys), "inner")


def county_lookup(
    df: DataFrame,
    counties: DataFrame,
    key: str = OUT_KEY,
    state_fips: str = "STATE_FIPS",
    county_fips: str = "COUNTY_FIPS",
) -> DataFrame:
    """Add ``state`` and ``county`` from every county row whose padded state
    code and stored county code equal the key's first 5 characters.

    The county table is broadcast when its row count is within the bound.
    """
    dim = counties.select(
        F.col("STATE").alias("state"),
        F.col("COUNTY").alias("county"),
        F.expr(county_key_sql(q(state_fips), q(county_fips))).alias("_county_key"),
    )
    if fits_broadcast(counties):
        dim = F.broadcast(dim)
    return df.join(dim, F.substring(F.col(key), 1, 5) == F.col("_county_key"), "inner").drop("_county_key")


def centroid_lookup(df: DataFrame, centroids: DataFrame, years: Sequence[int], key: str = OUT_KEY) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the one centroid table for every
    year; the table is repeated per year so the join keeps the (key, year)
    partitioning of ``df``."""
    per_year = centroids.select(
        F.col(q(KEY)).alias(key),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias(YEAR),
    )
    return df.join(per_year, [key, YEAR], "inner")


def join_topics(frames: Sequence[DataFrame], keys: Sequence[str] = JOIN_KEYS) -> DataFrame:
    """Chain inner joins of topic frames on (block group, year)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, list(keys), "inner")
    return out


def row_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    """Global row count; always one row, 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is null, one output column per input column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def group_means(columns: Mapping[str, tuple[str, int, int]]) -> list[Column]:
    """Exact, unweighted, null-skipping means: ``{out: (column, places, value_places)}``."""
    return [
        F.expr(exact_mean(q(col), places, value_places)).cast("double").alias(out)
        for out, (col, places, value_places) in columns.items()
    ]


def group_totals(columns: Mapping[str, str]) -> list[Column]:
    """Sums that are null when every value is null: ``{out: column}``."""
    return [F.sum(col).alias(out) for out, col in columns.items()]


def label_share(label: str = "risk_label", high: str = HIGH_RISK, low: str | None = None, places: int = 1) -> list[Column]:
    """Counts of the high (and low) label and the high share of all rows in %."""
    high_count = f"COUNT_IF({q(label)} = '{high}')"
    out = [F.expr(high_count).alias("high_risk_cbg_count")]
    if low is not None:
        out.append(F.expr(f"COUNT_IF({q(label)} = '{low}')").alias("low_risk_cbg_count"))
    out.append(F.expr(share_pct(high_count, "COUNT(1)", places)).cast("double").alias("high_risk_pct"))
    return out


def ordered_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the keys; applied when reading, as saved tables keep no order."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(int(n))
