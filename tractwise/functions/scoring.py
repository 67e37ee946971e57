"""Tiers, the composite adversity score and the risk label, as SQL expressions."""

from __future__ import annotations

from ..spec import HIGH_RISK, LOW_RISK, RISK_THRESHOLD, SCORE_TERMS, TIER_CUTS, TIER_LABELS
from .arithmetic import decimal_literal, fixed, q, weighted_terms, zero_if_null


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tier_label(median: str, cuts=TIER_CUTS, labels=TIER_LABELS) -> str:
    """Label of the first cut point the value is below, else the last label.

    A null value takes the last label, as the survey model does.
    """
    cuts, labels = tuple(cuts), tuple(labels)
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one label more than cut points")
    if any(a >= b for a, b in zip(cuts, cuts[1:])):
        raise ValueError("cut points must be strictly ascending")
    if not cuts:
        return sql_string(labels[0])
    whens = " ".join(
        f"WHEN {median} < {decimal_literal(c)} THEN {sql_string(label)}" for c, label in zip(cuts, labels)
    )
    return f"CASE {whens} ELSE {sql_string(labels[-1])} END"


def composite_score(terms=SCORE_TERMS, places: int = 1) -> str:
    """Sum of ``rate / maximum * 100 * weight`` over the terms, rounded half-up.

    ``terms`` holds ``(rate_column, maximum, weight)``; rates are 2-place values
    and a null rate counts as 0. The score is exact from the rounded rates and
    is not capped.
    """
    coefficients, denominator = weighted_terms(terms)
    numerator = " + ".join(
        f"{decimal_literal(a)} * {zero_if_null(fixed(q(name), 2))}" for name, a in coefficients
    )
    return f"ROUND(({numerator}) / {decimal_literal(denominator)}, {places})"


def risk_label(score: str, threshold=RISK_THRESHOLD, high: str = HIGH_RISK, low: str = LOW_RISK) -> str:
    """``high`` when the score is at least the threshold, else ``low``; never null."""
    return f"CASE WHEN {score} >= {decimal_literal(threshold)} THEN {sql_string(high)} ELSE {sql_string(low)} END"
