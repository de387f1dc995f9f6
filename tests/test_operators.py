"""Operators against brute-force NumPy / pandas versions on small frames built here,
including ties, NULLs, tiny groups and single-class groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensia.operators.binning import bin_index, fit_bins
from propensia.operators.ordering import ordered_prefix
from propensia.operators.quantiles import DECILES, exact_quantiles
from propensia.operators.ranking import ranking_metrics, score_curve


def brute_metrics(s, y):
    s, y = np.asarray(s, float), np.asarray(y, int)
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    ths = np.unique(s)[::-1]
    prec = np.array([(y[s >= t] == 1).mean() for t in ths])
    rec = np.array([(y[s >= t] == 1).sum() / y.sum() for t in ths])
    ap = float(sum((rec[i] - (rec[i - 1] if i else 0)) * prec[i] for i in range(len(ths))))
    ks = max(abs((pos <= t).mean() - (neg <= t).mean()) for t in ths)
    f1 = 2 * prec * rec / (prec + rec + 1e-9)
    best = max(range(len(ths)), key=lambda i: (f1[i], -ths[i]))
    return auc, ap, ks, ths[best]


@pytest.mark.parametrize("n", [7, 23, 500])
def test_exact_quantiles_both_paths(spark, n):
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n).astype(str), "value": np.round(rng.exponential(5, n), 0)})
    df = spark.createDataFrame(pdf)
    small = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], DECILES).collect()}
    big = {r["g"]: r["q"] for r in exact_quantiles(df, ["g"], DECILES, small_group=0, accuracy=50).collect()}
    for g, part in pdf.groupby("g"):
        ref = np.quantile(part.value, DECILES)
        assert np.allclose(small[g], ref)
        assert np.allclose(big[g], ref)


def test_exact_quantiles_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,), (None,)], "value double")
    q = exact_quantiles(df, [], [0.5]).first()
    assert q["n"] == 2 and q["q"][0] == 2.0


def test_ordered_prefix_matches_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 2, 300), "k": rng.integers(0, 20, 300), "id": np.arange(300), "v": rng.integers(0, 5, 300)})
    df = spark.createDataFrame(pdf).repartition(7)
    out = ordered_prefix(df, ["g"], [F.col("k").desc(), F.col("id")], ["v"]).toPandas()
    for g, part in pdf.groupby("g"):
        ref = part.sort_values(["k", "id"], ascending=[False, True]).reset_index(drop=True)
        got = out[out.g == g].sort_values("_pos").reset_index(drop=True)
        assert list(got["id"]) == list(ref["id"])
        assert list(got["_pos"]) == list(range(len(ref)))
        assert np.allclose(got["cum_v"], ref["v"].cumsum())


def test_ranking_metrics_with_ties(spark):
    rng = np.random.default_rng(3)
    s = np.round(rng.random(400), 1)  # heavy ties
    y = (rng.random(400) < 0.3 + 0.4 * s).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"score": s, "y": y}))
    m = ranking_metrics(df).first()
    auc, ap, ks, t = brute_metrics(s, y)
    assert m["roc_auc"] == pytest.approx(auc)
    assert m["pr_auc"] == pytest.approx(ap)
    assert m["ks"] == pytest.approx(ks)
    assert m["threshold"] == pytest.approx(t)
    assert m["gini"] == pytest.approx(2 * auc - 1)


def test_ranking_metrics_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.7, 0)], "score double, y int")
    m = ranking_metrics(df).first()
    assert m["roc_auc"] is None and m["ks"] is None and m["pr_auc"] is None


def test_ranking_metrics_per_group(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 600), "score": rng.random(600)})
    pdf["y"] = (rng.random(600) < pdf.score).astype(int)
    got = {r["g"]: r for r in ranking_metrics(spark.createDataFrame(pdf), groups=["g"]).collect()}
    for g, part in pdf.groupby("g"):
        auc, ap, ks, _ = brute_metrics(part.score, part.y)
        assert got[g]["roc_auc"] == pytest.approx(auc)
        assert got[g]["pr_auc"] == pytest.approx(ap)
        assert got[g]["ks"] == pytest.approx(ks)


def test_score_curve_lowest_threshold_is_all(spark):
    df = spark.createDataFrame([(0.2, 1), (0.2, 0), (0.9, 1), (0.4, 0)], "score double, y int")
    c = score_curve(df).orderBy("score").first()
    assert c["cum_pos"] == 2 and c["cum_neg"] == 2


def brute_safe_bins(v):
    v = pd.Series(v).dropna()
    if v.nunique() <= 10:
        return "value", [], v.nunique()
    edges = sorted(set(np.quantile(v, DECILES)))
    idx = np.searchsorted(edges[1:-1], v.values, side="left") + 1
    if len(set(idx)) >= 3:
        return "quantile", edges, len(set(idx))
    k = min(5, v.nunique())
    ee = list(np.linspace(v.min(), v.max(), k + 1))
    ee[0] -= 0.001 * (v.max() - v.min())
    idx = np.searchsorted(ee[1:-1], v.values, side="left") + 1
    return "equal_width", ee, len(set(idx))


def test_fit_bins_methods(spark):
    rng = np.random.default_rng(7)
    n = 400
    pdf = pd.DataFrame(
        {
            "few": rng.integers(0, 4, n).astype(float),  # value bins
            "skewed": np.where(rng.random(n) < 0.93, 0.0, rng.exponential(100, n)),  # most values 0 -> equal width
            "cont": rng.normal(size=n),
            "eleven": rng.integers(0, 11, n).astype(float),  # 11 distinct -> quantile bins
        }
    )
    pdf.loc[::9, "cont"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "few double, skewed double, cont double, eleven double")
    specs = {s.feature: s for s in fit_bins(df, list(pdf.columns), [])}
    for c in pdf.columns:
        method, edges, nb = brute_safe_bins(pdf[c])
        assert specs[c].method == method, c
        assert specs[c].n_bins == nb, c
        assert np.allclose(specs[c].edges, edges), c


def test_bin_index_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (2.0,), (9.0,), (-5.0,)], "v double")
    e = F.array(F.lit(0.0), F.lit(1.0), F.lit(2.0), F.lit(3.0))
    got = [r["b"] for r in df.select(bin_index(F.col("v"), e).alias("b")).collect()]
    assert got == [1, 1, 2, 2, 3, 1]


def brute_psi(e, a, numeric=True):
    e, a = pd.Series(e).dropna(), pd.Series(a).dropna()
    if not numeric or e.nunique() <= 10:
        keys = sorted(set(e) | set(a))
        ps = e.value_counts(normalize=True)
        pa = a.value_counts(normalize=True)
        return sum((pa.get(k, 1e-4) - ps.get(k, 1e-4)) * np.log(pa.get(k, 1e-4) / ps.get(k, 1e-4)) for k in keys)
    edges = sorted(set(np.quantile(e, DECILES)))
    edges[0], edges[-1] = -np.inf, np.inf
    # mirrored, as bins are closed on the right
    ce, ca = (np.histogram(-side, np.negative(edges[::-1]))[0] / len(side) for side in (e, a))
    ce = np.where(ce == 0, 1e-4, ce)
    with np.errstate(divide="ignore"):
        return float(np.sum((ca - ce) * np.log(ca / ce)))


def _long(spark, values, feature="x"):
    rows = [(feature, float(v), str(float(v))) for v in values if v is not None]
    return spark.createDataFrame(rows, "feature string, num double, txt string")
