"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb
import pandas as pd

TABLES = [
    "pos_lines",
    "panel_orders",
    "meals",
    "centers",
    "products",
    "deliveries",
    "restaurant_locations",
    "road_edges",
    "food_sites",
    "areas",
    "loss_obs",
    "charities",
]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00")
    if hasattr(v, "item") and not hasattr(v, "tolist") is False and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(frame: pd.DataFrame, cols):
    out = []
    for rec in frame[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6):
    """Same multiset of rows, column by column, doubles within a tolerance."""
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    exp_cols = [c for c in expected.columns]
    assert [c.lower() for c in cols] == [c.lower() for c in exp_cols], (cols, exp_cols)
    expected = expected.copy()
    expected.columns = cols
    g = sorted(_rows(got, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def check_against_sql(spark_df, root: str, sql: str, **tol):
    assert_same(spark_df, duckdb_frame(root, sql), **tol)


def strip_sql(sql: str) -> str:
    return re.sub(r"\s+", " ", sql).strip()
