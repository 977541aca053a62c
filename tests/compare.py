"""Multiset comparison of a Spark result with the result of a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["order_log", "send_receipts", "offset_commits", "lineitem", "part"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(value):
    if isinstance(value, np.generic):
        value = value.item()
    if hasattr(value, "asDict"):
        value = value.asDict()
    if value is None or value is pd.NaT or value is pd.NA:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, pd.Timestamp) or hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ("ts", ts.value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, (list, tuple, np.ndarray)):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return ("seq", tuple(_norm(v) for v in seq))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    return ("str", str(value))


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if a[0] == "seq" and b[0] == "seq" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, sql: str, folder: str) -> None:
    """The Spark result equals the statement's result as a multiset of rows."""
    expected = duckdb_frame(sql, folder)
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    got, want = _rows(actual), _rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
