"""Expressions of the model as Spark SQL text: exact rates and means, tiers,
scores, labels and display strings. Wrap any of them with :func:`col` to use
it in the DataFrame API."""

from .arithmetic import (
    col,
    decimal_literal,
    exact_mean,
    exact_ratio,
    fixed,
    null_safe_sum,
    q,
    rate_pct,
    share_pct,
    weighted_terms,
    zero_if_null,
)
from .formatting import dollars, percent
from .scoring import composite_score, risk_label, sql_string, tier_label

__all__ = [
    "col",
    "composite_score",
    "decimal_literal",
    "dollars",
    "exact_mean",
    "exact_ratio",
    "fixed",
    "null_safe_sum",
    "percent",
    "q",
    "rate_pct",
    "risk_label",
    "share_pct",
    "sql_string",
    "tier_label",
    "weighted_terms",
    "zero_if_null",
]
