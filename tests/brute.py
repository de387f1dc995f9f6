"""Plain pandas / NumPy statements of the panel statistics, for comparison."""

from __future__ import annotations

import numpy as np
import pandas as pd

ROLES = {"customer_id", "snapshot_month", "cc_conversion_next_1m", "loaded_at"}
CATEGORICAL = ["segment", "branch_code", "ref_code", "source_system"]
DECILES = [i / 10 for i in range(11)]


def panel(tables_dir: str) -> pd.DataFrame:
    raw = pd.read_parquet(f"{tables_dir}/account_months.parquet")
    raw = raw[raw.snapshot_month.notna()].copy()
    raw["_m"] = pd.to_datetime(raw.snapshot_month).dt.to_period("M").astype(str)
    raw = raw.sort_values(["loaded_at", "ref_code"], ascending=[False, False])
    p = raw.drop_duplicates(["customer_id", "_m"], keep="first")
    return p.rename(columns={"_m": "month"}).reset_index(drop=True)


def features(p: pd.DataFrame) -> tuple[list[str], list[str]]:
    cols = [c for c in p.columns if c not in ROLES and c != "month"]
    return [c for c in cols if c not in CATEGORICAL], [c for c in cols if c in CATEGORICAL]


def labelled_train(p: pd.DataFrame) -> pd.DataFrame:
    return p[p.cc_conversion_next_1m.isin([0, 1]) & (p.month <= "2025-10")]


def bin_of(v: np.ndarray, edges: list[float]) -> np.ndarray:
    return np.searchsorted(np.asarray(edges[1:-1]), v, side="left") + 1


def safe_bins(s: pd.Series, categorical: bool = False, always_quantile: bool = False):
    v = s.dropna()
    if categorical or (v.nunique() <= 10 and not always_quantile):
        return "value", [], v.nunique()
    edges = sorted(set(np.quantile(v.astype(float), DECILES)))
    b = bin_of(v.astype(float).values, edges)
    if len(set(b)) >= 3 or always_quantile:
        return "quantile", edges, len(set(b))
    k = min(5, v.nunique())
    ee = list(np.linspace(v.min(), v.max(), k + 1))
    ee[0] -= 0.001 * (v.max() - v.min())
    return "equal_width", ee, len(set(bin_of(v.astype(float).values, ee)))


def binned(s: pd.Series, method: str, edges: list[float]) -> pd.Series:
    v = s.dropna()
    if method == "value":
        return v.astype(str) if v.dtype == object else v
    return pd.Series(bin_of(v.astype(float).values, edges), index=v.index)


def iv(x: pd.Series, y: pd.Series, categorical: bool = False) -> float:
    method, edges, _ = safe_bins(x, categorical)
    b = binned(x, method, edges)
    yy = y.loc[b.index]
    t = pd.DataFrame({"b": b, "y": yy}).groupby("b")["y"].agg(good=lambda s: (s == 0).sum(), bad=lambda s: (s == 1).sum())
    n = len(t)
    g0, b0 = t.good.sum(), t.bad.sum()
    if n < 2 or g0 == 0 or b0 == 0:
        return 0.0
    G, B = max(g0, 1), max(b0, 1)
    pg = (t.good + 0.5) / (G + 0.5 * n)
    pb = (t.bad + 0.5) / (B + 0.5 * n)
    return float(((pg - pb) * np.log(pg / pb)).sum())


def psi(e: pd.Series, a: pd.Series, categorical: bool = False, floor_actual: bool = False) -> float | None:
    e, a = e.dropna(), a.dropna()
    if len(e) == 0 or len(a) == 0:
        return None
    if categorical or e.nunique() <= 10:
        keys = set(e) | set(a)
        pe, pa = e.value_counts(normalize=True), a.value_counts(normalize=True)
        return float(sum((pa.get(k, 1e-4) - pe.get(k, 1e-4)) * np.log(pa.get(k, 1e-4) / pe.get(k, 1e-4)) for k in keys))
    edges = sorted(set(np.quantile(e.astype(float), DECILES)))
    edges[0], edges[-1] = -np.inf, np.inf
    if len(edges) == 2:
        edges = [-np.inf, np.inf]
    ce = np.bincount(bin_of(e.astype(float).values, edges) - 1, minlength=len(edges) - 1) / len(e)
    ca = np.bincount(bin_of(a.astype(float).values, edges) - 1, minlength=len(edges) - 1) / len(a)
    ce = np.where(ce == 0, 1e-4, ce)
    if floor_actual:
        ca = np.where(ca == 0, 1e-4, ca)
    with np.errstate(divide="ignore"):
        return float(np.sum((ca - ce) * np.log(ca / ce)))
