"""Small census-shaped source folders built row by row for tests.

All block groups, counties and numbers here are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

B19 = ["B19001e1"] + [f"B19001e{i}" for i in range(2, 18)] + ["B19013e1"]
B23 = ["B23025e1", "B23025e2", "B23025e5"]
B25 = ["B25070e1", "B25070e9", "B25070e10"]
B27 = ["B27010e1", "B27010e17", "B27010e33"]
B17 = ["B17001e1", "B17001e2"]


def _write(folder: str, name: str, columns: list[str], rows: list[dict], key: str | None = "CENSUS_BLOCK_GROUP"):
    fields = []
    if key:
        fields.append(pa.field(key, pa.string()))
    for c in columns:
        fields.append(pa.field(c, pa.int64()))
    schema = pa.schema(fields)
    data = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(data, schema=schema), os.path.join(folder, f"{name}.parquet"))


def write_sources(
    folder: str,
    b19: dict[int, list[dict]] | None = None,
    b23: dict[int, list[dict]] | None = None,
    b25: dict[int, list[dict]] | None = None,
    b27: dict[int, list[dict]] | None = None,
    counties: list[tuple[str, str, str, str]] | None = None,
    centroids: list[tuple[str, float, float]] | None = None,
) -> str:
    """Write the twelve source tables; missing subjects and years are empty."""
    os.makedirs(folder, exist_ok=True)
    for subject, cols, rows in (("b19", B19, b19), ("b23", B23, b23), ("b25", B25, b25), ("b27", B27, b27), ("b17", B17, None)):
        for year in (2019, 2020):
            _write(folder, f"cbg_{subject}_{year}", cols, (rows or {}).get(year, []))
    county_schema = pa.schema([(c, pa.string()) for c in ("STATE", "STATE_FIPS", "COUNTY_FIPS", "COUNTY", "CLASS_CODE")])
    county_rows = counties or []
    pq.write_table(
        pa.table(
            {
                "STATE": [r[0] for r in county_rows],
                "STATE_FIPS": [r[1] for r in county_rows],
                "COUNTY_FIPS": [r[2] for r in county_rows],
                "COUNTY": [r[3] for r in county_rows],
                "CLASS_CODE": ["H1" for _ in county_rows],
            },
            schema=county_schema,
        ),
        os.path.join(folder, "cbg_fips_codes.parquet"),
    )
    centroid_rows = centroids or []
    centroid_schema = pa.schema(
        [
            ("CENSUS_BLOCK_GROUP", pa.string()),
            ("AMOUNT_LAND", pa.int64()),
            ("AMOUNT_WATER", pa.int64()),
            ("LATITUDE", pa.float64()),
            ("LONGITUDE", pa.float64()),
        ]
    )
    pq.write_table(
        pa.table(
            {
                "CENSUS_BLOCK_GROUP": [r[0] for r in centroid_rows],
                "AMOUNT_LAND": [1000 for _ in centroid_rows],
                "AMOUNT_WATER": [0 for _ in centroid_rows],
                "LATITUDE": [r[1] for r in centroid_rows],
                "LONGITUDE": [r[2] for r in centroid_rows],
            },
            schema=centroid_schema,
        ),
        os.path.join(folder, "cbg_geographic_data.parquet"),
    )
    return folder


def income_row(cbg: str, households: int | None, median: int | None, brackets: list | None = None) -> dict:
    row = {"CENSUS_BLOCK_GROUP": cbg, "B19001e1": households, "B19013e1": median}
    cells = brackets if brackets is not None else [households // 16 if households else 0] * 16
    for i, v in enumerate(cells, start=2):
        row[f"B19001e{i}"] = v
    return row


def labor_row(cbg: str, pop: int | None, labor_force: int | None, unemployed: int | None) -> dict:
    return {"CENSUS_BLOCK_GROUP": cbg, "B23025e1": pop, "B23025e2": labor_force, "B23025e5": unemployed}


def rent_row(cbg: str, renters: int | None, burdened_30_50: int | None, burdened_50: int | None) -> dict:
    return {"CENSUS_BLOCK_GROUP": cbg, "B25070e1": renters, "B25070e9": burdened_30_50, "B25070e10": burdened_50}


def health_row(cbg: str, universe: int | None, young: int | None, adult: int | None) -> dict:
    return {"CENSUS_BLOCK_GROUP": cbg, "B27010e1": universe, "B27010e17": young, "B27010e33": adult}
