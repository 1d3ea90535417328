"""Compare a Spark result with DuckDB running SQL that states the expected result over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, *, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    d_rows = [tuple(norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=repr)
        d_rows = sorted(d_rows, key=repr)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
