"""The census model's fixed choices, gathered in one frozen spec.

Every operator in the package takes these values as arguments; the defaults
below describe the survey product this library was built for: ACS block-group
tables for the 2019 and 2020 vintages, one wide table per subject and year.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "CENSUS_BLOCK_GROUP"
"""Block-group key column of every subject and centroid table."""

OUT_KEY = "census_block_group"
YEAR = "acs_year"

SUBJECTS = ("b17", "b19", "b23", "b25", "b27")
"""Survey subjects: poverty, income, employment, housing, health insurance."""

YEARS = (2019, 2020)

COUNTY_TABLE = "cbg_fips_codes"
CENTROID_TABLE = "cbg_geographic_data"


def subject_table(subject: str, year: int) -> str:
    """Name of one subject table for one vintage, e.g. ``cbg_b19_2019``."""
    return f"cbg_{subject}_{year}"


SOURCE_TABLES = tuple(subject_table(s, y) for s in SUBJECTS for y in YEARS) + (
    COUNTY_TABLE,
    CENTROID_TABLE,
)
"""The twelve raw tables a full refresh reads and snapshots."""


# Household income brackets of B19001 (cells e2..e17) folded into four bands.
INCOME_BANDS = (
    ("hh_under_25k", ("B19001e2", "B19001e3", "B19001e4", "B19001e5")),
    ("hh_25k_to_50k", ("B19001e6", "B19001e7", "B19001e8", "B19001e9", "B19001e10")),
    ("hh_50k_to_100k", ("B19001e11", "B19001e12", "B19001e13")),
    ("hh_over_100k", ("B19001e14", "B19001e15", "B19001e16", "B19001e17")),
)

# Income tiers by median household income: upper cut points (exclusive) and
# the labels of the four tiers; a missing median falls into the last tier.
TIER_CUTS = (25000, 50000, 100000)
TIER_LABELS = (
    "Tier 1: Under $25k",
    "Tier 2: $25k-$50k",
    "Tier 3: $50k-$100k",
    "Tier 4: $100k+",
)

# Composite adversity score: each rate is divided by a realistic maximum,
# scaled to 100 and weighted (unemployment, rent burden, uninsured).
SCORE_TERMS = (
    ("unemployment_rate_pct", 30, "0.33"),
    ("rent_burden_rate_pct", 80, "0.33"),
    ("uninsured_rate_pct", 50, "0.34"),
)

# Risk labels and the score at or above which a block group is high risk.
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"
RISK_THRESHOLD = 50

# Reliability filter of the fact table: medians must be known and a block
# group must hold strictly more than this many households.
MIN_HOUSEHOLDS = 50

# Coded survey cells read by the staging layer, with their readable names.
INCOME_CELLS = {"median_hh_income": "B19013e1", "hh_total": "B19001e1"}
LABOR_CELLS = {"pop_16_and_over": "B23025e1", "labor_force": "B23025e2", "unemployed": "B23025e5"}
RENT_CELLS = {"renter_hh_total": "B25070e1", "burdened_cells": ("B25070e9", "B25070e10"), "severe_cell": "B25070e10"}
OWNER_CELLS = {"owner_hh_total": "B25091e1", "burdened_cells": ("B25091e9", "B25091e10")}
HEALTH_CELLS = {"insurance_universe": "B27010e1", "uninsured_cells": ("B27010e17", "B27010e33")}
POVERTY_CELLS = {"poverty_universe": "B17001e1", "below_poverty": "B17001e2"}
# Incomes that stand for the households of the brackets B19001e2 to B19001e17:
# the middle of each, and a chosen value for the open top bracket.
BRACKET_INCOMES = (
    5000, 12500, 17500, 22500, 27500, 32500, 37500, 42500, 47500,
    55000, 67500, 87500, 112500, 137500, 175000,
)
TOP_BRACKET_INCOME = 250000
# The lowest income of each of the same sixteen brackets.
BRACKET_FLOORS = (
    0, 10000, 15000, 20000, 25000, 30000, 35000, 40000,
    45000, 50000, 60000, 75000, 100000, 125000, 150000, 200000,
)
COUNTY_COLUMNS = ("STATE", "STATE_FIPS", "COUNTY_FIPS", "COUNTY")
CENTROID_COLUMNS = ("LATITUDE", "LONGITUDE")


def _required_subject_columns() -> dict[str, tuple[str, ...]]:
    income = tuple(f"B19001e{i}" for i in range(1, 18)) + ("B19013e1",)
    labor = ("B23025e1", "B23025e2", "B23025e5")
    housing = ("B25070e1", "B25070e9", "B25070e10")
    health = ("B27010e1", "B27010e17", "B27010e33")
    return {"b19": income, "b23": labor, "b25": housing, "b27": health}


@dataclass(frozen=True)
class CensusSpec:
    """All tunable values of the build in one place."""

    years: tuple[int, ...] = YEARS
    income_bands: tuple = INCOME_BANDS
    tier_cuts: tuple[int, ...] = TIER_CUTS
    tier_labels: tuple[str, ...] = TIER_LABELS
    score_terms: tuple = SCORE_TERMS
    risk_threshold: float = RISK_THRESHOLD
    min_households: int = MIN_HOUSEHOLDS
    required_subject_columns: dict = field(default_factory=_required_subject_columns)

    def required_columns(self) -> dict[str, tuple[str, ...]]:
        """Columns that the build reads, per source table name."""
        out: dict[str, tuple[str, ...]] = {}
        for subject, cells in self.required_subject_columns.items():
            for year in self.years:
                out[subject_table(subject, year)] = (KEY,) + tuple(cells)
        out[COUNTY_TABLE] = COUNTY_COLUMNS
        out[CENTROID_TABLE] = (KEY,) + CENTROID_COLUMNS
        return out


DEFAULT_SPEC = CensusSpec()

STAGING_DB = "staging"
MARTS_DB = "marts"
