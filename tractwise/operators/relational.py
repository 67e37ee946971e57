"""Relational building blocks of the model, as Spark SQL text and DataFrames.

Survey vintages arrive as one table per year. They are stacked first, with an
integer year column, and joined afterwards on (block group, year), so any
number of years costs one join per topic and every join shares one hash
partitioning. The centroid table has no year; it is repeated once per stacked
year with ``explode`` (a fixed, small list) so that it joins on the same
(block group, year) keys and needs no second exchange of the subject rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import q
from ..spec import YEAR


def stack_vintages_sql(branches: Mapping[int, tuple[str, str, str | None]]) -> str:
    """``UNION ALL`` of one ``SELECT`` per year, each tagged with ``acs_year``.

    ``branches`` maps a year to ``(select_list, relation, where)``; duplicates
    are kept, as the survey tables list some block groups twice.
    """
    parts = []
    for year, (select_list, relation, where) in sorted(branches.items()):
        sql = f"SELECT {select_list}, {int(year)} AS {q(YEAR)} FROM {relation}"
        if where:
            sql += f" WHERE {where}"
        parts.append(sql)
    return "\nUNION ALL\n".join(parts)


def per_year_sql(select_list: str, relation: str, years: Sequence[int]) -> str:
    """Rows of a year-less table repeated once for each year."""
    year_list = ", ".join(str(int(y)) for y in years)
    return f"SELECT {select_list}, {q(YEAR)} FROM {relation} LATERAL VIEW explode(array({year_list})) AS {q(YEAR)}"


def county_key_sql(state_fips: str, county_fips: str) -> str:
    """State code left-padded with '0' to 2 characters (longer codes cut to 2)
    followed by the county code as stored. Matches the first 5 key characters."""
    return f"concat(lpad({state_fips}, 2, '0'), {county_fips})"


BROADCAST_MAX_ROWS = 200_000
"""Largest dimension (in rows) that a join ships whole to every task."""


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a dimension is small enough to broadcast, checked by counting
    it (a footer-only scan for Parquet). Beyond the bound, the planner picks
    the join strategy from its size estimates instead."""
    return df.limit(max_rows + 1).count() <= max_rows


def stack_vintages(frames: Mapping[int, DataFrame]) -> DataFrame:
    """DataFrame form: tag each year's rows with ``acs_year`` and append them."""
    tagged = [df.withColumn(YEAR, F.lit(int(y))) for y, df in sorted(frames.items())]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def vintage_row_counts(frames: Mapping[int, DataFrame]) -> DataFrame:
    """One ``(row_count, survey_year)`` row per table, the year as text.

    A global count always yields a row, so an empty table gives 0.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("survey_year", F.lit(str(y)))
        for y, df in sorted(frames.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
