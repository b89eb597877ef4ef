"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import decimal
import math
import os

import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = [
    "people", "logins", "feed_files", "party_links", "parties",
    "passenger_messages", "seen_ledger", "text_parts",
]


def folder(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, sf)


def duck_for(path: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        if v.tzinfo is not None:
            import datetime as dt

            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows):
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, *, ordered_by=None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = normalise(got), normalise(want)
    for i, (a, b) in enumerate(zip(g, w)):
        assert a == b, f"first difference at sorted row {i}: {a} != {b}"
