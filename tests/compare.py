"""Result comparison for tests: Spark DataFrame against a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("gdp_feed", "feed_files", "code_lists", "dashboard_requests", "orders", "customer",
          "nation", "region")


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, repr(x) if not isinstance(x, (int, float))
                                            else round(float(x), 6)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the expected rows (as text)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns {list(got.columns)} != {list(expected.columns)}"]
    cols = list(got.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != {len(e)}")
    for a, b in zip(g, e):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
