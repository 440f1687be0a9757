"""Compare a Spark result with the library's reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import math

import duckdb

from runwatch.plans import bookings, learning, monitoring
from runwatch.plans.reference import reference_sql
from runwatch.schemas import RAW_INPUTS


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def sort_key(row: tuple):
    return tuple((x is None, str(x)) for x in row)
