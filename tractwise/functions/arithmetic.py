"""Exact decimal arithmetic for rates, scores and means.

Survey rates are published to 2 places, scores to 1 and means to a fixed
number of places, always rounded half-up from the exact value. Doubles cannot
give that (``23 / 160 * 100`` is exactly 14.375 but 14.37 as a double), so
every quotient here is a Spark decimal division with enough scale that
rounding the quotient equals rounding the exact rational. Values leave the
package as doubles, which convert back to the same decimals losslessly.

Each builder returns Spark SQL text, so the same expression serves the SQL
views of the staging layer and, through :func:`col`, the DataFrame API.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_TYPE = "DECIMAL(20,0)"


def q(name: str) -> str:
    """A column or table name as a quoted identifier; dotted paths stay dotted."""
    return ".".join(f"`{part}`" for part in name.split("."))


def col(sql: str) -> Column:
    """Turn an expression built here into a Column."""
    return F.expr(sql)


def decimal_literal(value) -> str:
    """A number as an exact decimal literal (``0.1`` stays one tenth)."""
    d = Decimal(str(value))
    t = d.as_tuple()
    scale = max(-t.exponent, 0) if isinstance(t.exponent, int) else 0
    precision = min(max(len(t.digits), scale + 1) + 1, 38)
    return f"CAST('{d}' AS DECIMAL({precision},{scale}))"


def fixed(expr: str, places: int) -> str:
    """A double or integer expression as a decimal with ``places`` digits.

    A double holding a value already rounded to ``places`` converts back to
    exactly that decimal, so rates read from a saved table lose nothing.
    """
    return f"CAST({expr} AS DECIMAL(18,{places}))"


def zero_if_null(expr: str) -> str:
    return f"COALESCE({expr}, 0)"


def null_safe_sum(columns) -> str:
    """Row-wise sum of columns, a missing cell counting as 0; never null."""
    return " + ".join(zero_if_null(q(c)) for c in columns)


def rate_pct(numerator: str, denominator: str, places: int = 2) -> str:
    """``100 * numerator / denominator`` rounded half-up, exactly.

    Null when the denominator is null or 0, or the numerator is null.
    Arguments are SQL expressions.
    """
    return (
        f"ROUND(CAST({numerator} AS {COUNT_TYPE}) * 100"
        f" / CAST(NULLIF({denominator}, 0) AS {COUNT_TYPE}), {places})"
    )


def exact_ratio(numerator: str, denominator: str, places: int) -> str:
    """Quotient of two numbers with at most 2 decimals, rounded half-up; null on 0."""
    return (
        f"ROUND(CAST({numerator} AS DECIMAL(20,2))"
        f" / NULLIF(CAST({denominator} AS DECIMAL(20,2)), 0), {places})"
    )


def exact_mean(expr: str, places: int, value_places: int) -> str:
    """Unweighted mean of non-null values, rounded half-up from the exact value.

    ``expr`` must hold numbers with at most ``value_places`` decimals. The mean
    is ``sum / count`` in decimals, so it skips the extra rounding of a decimal
    ``AVG``. Null when no value is present. An aggregate expression.
    """
    v = fixed(expr, value_places)
    return (
        f"ROUND(CAST(SUM({v}) AS DECIMAL(20,{value_places}))"
        f" / CAST(NULLIF(COUNT({v}), 0) AS {COUNT_TYPE}), {places})"
    )


def share_pct(part: str, whole: str, places: int = 1) -> str:
    """``100 * part / whole`` of two counts, rounded half-up; null if whole is 0."""
    return rate_pct(part, whole, places)


def weighted_terms(terms) -> tuple[list[tuple[str, int]], int]:
    """Fold ``rate / maximum * 100 * weight`` terms into integer coefficients.

    Returns ``([(column, a_i)], L)`` with the score equal to
    ``sum(a_i * rate_i) / L`` exactly and every ``a_i`` and ``L`` an integer.
    Weights and maxima are read through their decimal text, so ``0.33`` means
    exactly 33/100.
    """
    coefficients = []
    for column, maximum, weight in terms:
        m = Fraction(Decimal(str(maximum)))
        if m == 0:
            raise ValueError(f"maximum of {column} must not be 0")
        coefficients.append((column, Fraction(100) * Fraction(Decimal(str(weight))) / m))
    denominator = 1
    for _, c in coefficients:
        denominator = lcm(denominator, c.denominator)
    return [(name, int(c * denominator)) for name, c in coefficients], denominator
