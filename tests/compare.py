"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "text_lines", "log_lines", "order_lines", "product_lines", "feed_left", "feed_right",
    "product_file", "dim_product", "probe_rows", "visit_topic",
]


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return _canon(pd.Timestamp(v))
    if hasattr(v, "hour") and hasattr(v, "year"):
        return _canon(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    cols = sorted(pdf.columns)
    out = [tuple(_canon(r[c]) for c in cols) for r in pdf.to_dict("records")]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql: str) -> int:
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:3]
        only_e = [r for r in e if r not in gs][:3]
        raise AssertionError(f"rows differ; only in spark {only_g}; only in duckdb {only_e}")
    return len(g)
