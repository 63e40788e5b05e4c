"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

FLEET_TABLES = ("rides", "technician_actions", "vehicles", "customers", "work_orders", "data_dictionary")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in FLEET_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]

    def key(row):
        return tuple((0, "") if v is None else (1, repr(type(v).__name__), str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)

    return sorted(rows, key=key)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    grows, erows = _rows(got), _rows(expected)
    bad = [(g, e) for g, e in zip(grows, erows) if not all(_close(a, b, rel, abs_) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
