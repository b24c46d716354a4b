"""Helpers to compare a Spark result with a DuckDB result row for row, ignoring order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np

TABLES = [
    "supplier_extracts",
    "partner_rows",
    "pcn_features",
    "crawled_pages",
    "crawl_entries",
    "bundle_files",
]


def normal(value, digits: int = 9):
    """A hashable, comparable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return None
        return round(float(value), digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(normal(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v, digits)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = [tuple(normal(r[c]) for c in cols) for r in df.collect()]
    return cols, sorted(rows, key=sort_key)


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    index = [names.index(c) for c in cols]
    rows = [tuple(normal(r[i]) for i in index) for r in rel.fetchall()]
    return sorted(rows, key=sort_key)


def assert_same(spark_df, con, sql: str) -> None:
    cols, got = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n   sql {w}\n cols  {cols}"
