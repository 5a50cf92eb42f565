"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("order_feed", "customer_master", "report_snapshot", "api_responses", "dataset_lines")


def _norm(v):
    if isinstance(v, float):
        return Decimal(repr(round(v, 6))).normalize()
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(folder: Path, sql: str, columns: list[str]):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return rel.fetchall()


def assert_same_rows(df, folder: Path, sql: str):
    """The rows of ``df`` equal, as a multiset, those of ``sql``."""
    got = normalize(tuple(r) for r in df.collect())
    want = normalize(duckdb_rows(folder, sql, [f'"{c}"' for c in df.columns]))
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum((want - got).values())} rows missing, e.g. {missing}; "
                             f"{sum((got - want).values())} unexpected, e.g. {extra}")
