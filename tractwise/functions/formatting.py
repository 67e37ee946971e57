"""Display strings for report tables, as SQL expressions."""

from __future__ import annotations


def dollars(expr: str) -> str:
    """Whole dollars with thousands separators, e.g. ``$19,016``; null stays null."""
    return f"CASE WHEN {expr} IS NOT NULL THEN format_string('$%,.0f', CAST({expr} AS DOUBLE)) END"


def percent(expr: str, places: int = 2) -> str:
    """A rate with exactly ``places`` decimals and a ``%`` sign, e.g. ``5.90%``."""
    return f"CASE WHEN {expr} IS NOT NULL THEN format_string('%.{places}f%%', CAST({expr} AS DOUBLE)) END"
