"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "prescription", "prescriber", "drug", "zip_fips", "fips_county", "population",
    "overdose_deaths", "cbsa", "county_shapes", "county_region",
]


def duck(folder: Path | str, frames: dict | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder`` (or per given pandas frame)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    if frames is not None:
        for name, frame in frames.items():
            con.register(name, frame)
        return con
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).where(pdf.notna(), None).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6, ordered: bool = False):
    """Assert that the Spark DataFrame and the SQL result hold the same rows (as multisets)."""
    got = spark_df.toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got.astype(object).where(got.notna(), None).itertuples(index=False)]
        w = [tuple(_norm(v, digits) for v in r) for r in want.astype(object).where(want.notna(), None).itertuples(index=False)]
        assert g == w
        return
    g, w = rows_of(got, digits), rows_of(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
