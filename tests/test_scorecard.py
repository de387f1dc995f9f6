"""Binning, information value, weight of evidence and stability queries against
plain pandas statements of the same rules, on sf0.01 and on the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensia.plans import cleaning, curation, monitoring, scorecard
from tests import brute

DIRS = ["sf0.01", "odd"]


def close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("which", DIRS)
def test_safe_bin_edges(spark, data_root, which):
    d = f"{data_root}/{which}"
    p = brute.panel(d)
    lt = brute.labelled_train(p)
    num, cat = brute.features(p)
    got = {r["feature"]: r for r in scorecard.safe_bin_edges(spark, d).collect()}
    assert set(got) == set(num + cat)
    for c in num + cat:
        method, edges, nb = brute.safe_bins(lt[c], c in cat)
        assert got[c]["method"] == method, c
        assert got[c]["n_bins"] == nb, c
        assert np.allclose(got[c]["edges"], edges), c


@pytest.mark.parametrize("which", DIRS)
def test_iv_table(spark, data_root, which):
    d = f"{data_root}/{which}"
    p = brute.panel(d)
    lt = brute.labelled_train(p)
    num, cat = brute.features(p)
    got = {r["feature"]: r for r in scorecard.iv_table(spark, d).collect()}
    for c in num + cat:
        assert close(got[c]["iv"], brute.iv(lt[c], lt.cc_conversion_next_1m, c in cat)), c


def test_unalias_report_equals_iv_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = {r["feature"]: (r["iv"], r["strength"]) for r in scorecard.iv_table(spark, d).collect()}
    b = {r["feature"]: (r["iv"], r["strength"]) for r in curation.unalias_report(spark, d).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert close(a[k][0], b[k][0]) and a[k][1] == b[k][1]


def test_woe_map_sums_to_iv(spark, data_root):
    d = f"{data_root}/sf0.01"
    wm = scorecard.woe_map(spark, d)
    ivs = {r["feature"]: r["iv"] for r in scorecard.iv_table(spark, d).collect()}
    per = wm.groupBy("feature").agg(F.sum("good").alias("g"), F.sum("bad").alias("b"), F.count("*").alias("n"), F.collect_list(F.struct("good", "bad", "woe")).alias("rows")).collect()
    for r in per:
        G, B, n = max(r["g"], 1), max(r["b"], 1), r["n"]
        total = sum(((x["good"] + 0.5) / (G + 0.5 * n) - (x["bad"] + 0.5) / (B + 0.5 * n)) * x["woe"] for x in r["rows"])
        expected = 0.0 if n < 2 or r["g"] == 0 or r["b"] == 0 else total
        assert close(ivs[r["feature"]], expected, 1e-7), r["feature"]
    bins = wm.groupBy("feature").agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] for r in bins)


def test_woe_transform_unseen_and_null_are_zero(spark, data_root):
    d = f"{data_root}/odd"
    out = scorecard.woe_transform(spark, d)
    raw = brute.panel(d)
    assert out.count() == len(raw[raw.month <= "2025-12"])
    wm = {(r["feature"], r["value"]): r["woe"] for r in scorecard.woe_map(spark, d).where(F.col("feature") == "segment").collect()}
    j = out.join(curation.tables.panel(spark, d).select("customer_id", "snapshot_month", "segment"), ["customer_id", "snapshot_month"])
    for r in j.select("segment", "segment_woe").distinct().collect():
        assert close(r["segment_woe"], wm.get(("segment", r["segment"]), 0.0) if r["segment"] is not None else 0.0)


@pytest.mark.parametrize("which", DIRS)
def test_psi_table(spark, data_root, which):
    d = f"{data_root}/{which}"
    p = brute.panel(d)
    num, cat = brute.features(p)
    e, a = p[p.month == p.month.min()], p[p.month == p.month.max()]
    got = {r["feature"]: r["psi"] for r in scorecard.psi_table(spark, d).collect()}
    for c in num + cat:
        assert close(got[c], brute.psi(e[c], a[c], c in cat)), c


def test_monthly_feature_stability(spark, data_root):
    d = f"{data_root}/sf0.01"
    p = brute.panel(d)
    num, cat = brute.features(p)
    first = p.month.min()
    got = {(r["feature"], r["month"]): r["psi"] for r in scorecard.monthly_feature_stability(spark, d).collect()}
    months = sorted(m for m in p.month.unique() if m > first)
    assert len(got) == len(months) * len(num + cat)
    for m in months[::4]:
        for c in num + cat:
            assert close(got[(c, m)], brute.psi(p[p.month == first][c], p[p.month == m][c], c in cat)), (c, m)


def test_monthly_iv_stability(spark, data_root):
    d = f"{data_root}/sf0.01"
    p = brute.panel(d)
    lab = p[p.cc_conversion_next_1m.isin([0, 1])]
    num, cat = brute.features(p)
    got = {(r["feature"], r["month"]): r["iv"] for r in scorecard.monthly_iv_stability(spark, d).collect()}
    for m in ["2025-02", "2025-09"]:
        part = lab[lab.month == m]
        for c in num + cat:
            assert close(got[(c, m)], brute.iv(part[c], part.cc_conversion_next_1m, c in cat)), (c, m)


def test_score_psi(spark, data_root):
    d = f"{data_root}/sf0.01"
    s = pd.read_parquet(f"{d}/score_log.parquet").drop_duplicates("score_id")
    s = s[(s.model_version == "ccp-2.3") & s.score.notna() & ~np.isnan(s.score.astype(float))]
    m = pd.to_datetime(s.snapshot_month).dt.to_period("M").astype(str)
    expected = brute.psi(s[m <= "2025-10"].score, s[m >= "2025-11"].score)
    got = monitoring.score_psi(spark, d).first()
    assert close(got["psi"], expected)


def test_clean_transform_against_fits(spark, data_root):
    d = f"{data_root}/odd"
    p = brute.panel(d)
    train = p[p.month <= "2025-10"]
    num, cat = brute.features(p)
    dropped = [c for c in num + cat if train[c].isna().mean() > 0.70]
    out = cleaning.clean_transform(spark, d).toPandas()
    assert set(dropped).isdisjoint(out.columns)
    assert len(out) == len(p[p.month <= "2025-12"])
    for c in [c for c in num if c not in dropped][:20]:
        v = train[c].dropna().astype(float)
        col = p.set_index(["customer_id", "snapshot_month"])[c].astype(float)
        if v.nunique() > 10:
            lo, hi = np.quantile(v, [0.01, 0.99])
            if hi > lo:
                col = col.clip(lo, hi)
        col = col.fillna(float(np.median(v)) if len(v) else 0.0)
        got = out.set_index(["customer_id", "snapshot_month"])[c]
        assert np.allclose(got.loc[col.index.intersection(got.index)].sort_index(), col.loc[col.index.intersection(got.index)].sort_index())
    assert out.drop(columns=[c for c in out.columns if c not in cat]).isna().sum().sum() == 0


def test_smart_impute(spark, data_root):
    d = f"{data_root}/odd"
    p = brute.panel(d).drop(columns=["month", "cc_conversion_next_1m"])
    got = {r["column"]: (r["fill"], r["n_filled"]) for r in cleaning.smart_impute(spark, d).collect()}
    expected = {}
    for c in p.columns:
        n = int(p[c].isna().sum())
        if n == 0:
            continue
        if pd.api.types.is_numeric_dtype(p[c]):
            expected[c] = (repr(float(p[c].median())), n)
        else:
            vc = p[c].dropna().value_counts()
            top = sorted(vc[vc == vc.max()].index, key=lambda x: x.encode()) if len(vc) else []
            expected[c] = (top[0] if top else "unknown", n)
    assert got == expected
