"""Comparing frames with DuckDB over the same folder."""

import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def canonical(rows, ndigits=9):
    """Rows as a sorted list of tuples with floats rounded, for multiset equality."""
    out = []
    for r in rows:
        out.append(tuple(round(v, ndigits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))
