"""Helpers shared by the tests: data folders and DuckDB comparisons."""

from __future__ import annotations

import math
import os
from decimal import Decimal

from roadlens.schema import TABLES


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def scale_folder(sf: str) -> str:
    return os.path.join(data_root(), sf)


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v)
    # Sums of fractions differ in their last digits with the order of their terms.
    return float(f"{v:.12g}") if isinstance(v, float) else v


def normalise_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(normalise_rows(rows), key=sort_key)


def duckdb_rows(sql: str, tables: dict[str, str]) -> list[tuple]:
    """Runs ``sql`` in DuckDB over Parquet files registered as views."""
    import duckdb

    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def table_paths(folder: str) -> dict[str, str]:
    return {t: os.path.join(folder, f"{t}.parquet") for t in TABLES}
