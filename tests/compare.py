"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    """Sort key that is stable under last-bit differences of floating-point values."""
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def normalise(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str):
    columns, expected = duckdb_rows(base_dir, sql)
    assert list(df.columns) == columns, (df.columns, columns)
    got = normalise(spark_rows(df))
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    if not all(_same_row(a, b) for a, b in zip(got, want)):
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
