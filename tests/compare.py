"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

_ABS_TOL = [0.0]
TABLES = ["account_months", "score_log", "llm_calls", "trial_log", "price_list", "orders", "lineitem", "customer"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b)) or abs(a - b) <= _ABS_TOL[0]
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            out.append((1, str(v)))
        elif isinstance(v, int):
            out.append((1, f"{v:+025d}"))
        else:
            out.append((1, f"{v:+.8e}"))
    return tuple(out)


def assert_same_rows(spark_rows: list[dict], duck_df: pd.DataFrame, columns: list[str], tol: float = 1e-9, abs_tol: float = 0.0) -> None:
    _ABS_TOL[0] = abs_tol
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    exp = [tuple(_norm(v) for v in rec) for rec in duck_df[columns].itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(x, y, tol) for x, y in zip(g, e)), f"\nspark:  {g}\nduckdb: {e}"
