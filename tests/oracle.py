"""Running the SQL statement of a result in DuckDB over the same parquet tables, and comparing."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["injections", "injection_lines", "releases"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def _row_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, norm_rows([tuple(r) for r in df.collect()])


def assert_same(df, data_dir: str, sql: str, ordered: bool = True) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    d_rows = norm_rows(d_rows)
    assert s_cols == d_cols
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_row_key), sorted(d_rows, key=_row_key)
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
