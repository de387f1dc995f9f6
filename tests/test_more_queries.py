"""Approximate profiles, class histograms, monitoring and trend reports against
pandas statements or their stated error bounds."""

import numpy as np
import pandas as pd

from propensia.plans import cleaning, monitoring, profiling, scorecard
from tests import brute


def test_approx_column_profile_error_bounds(spark, sf001):
    p = brute.panel(sf001)
    num, cat = brute.features(p)
    got = {r["column"]: r for r in profiling.approx_column_profile(spark, sf001).collect()}
    within = 0
    for c in num + cat:
        exact = p[c].dropna().nunique()
        est = got[c]["n_distinct_approx"]
        assert got[c]["n_null"] == int(p[c].isna().sum())
        if exact <= 60:
            assert est == exact, c
        assert abs(est - exact) <= 0.15 * max(exact, 1), c
        within += abs(est - exact) <= 0.05 * max(exact, 1)
    assert within >= 0.95 * len(num + cat)


def test_approx_outlier_bounds_rank_bound(spark, sf001):
    p = brute.panel(sf001)
    train = p[p.month <= "2025-10"]
    got = {r["column"]: r for r in cleaning.approx_outlier_bounds(spark, sf001).collect()}
    exact = {r["column"] for r in cleaning.fit_outlier_bounds(spark, sf001).collect()}
    assert set(got) == exact
    for c, r in got.items():
        v = train[c].dropna().astype(float)
        lo_a, lo_b, hi_a, hi_b = np.quantile(v, [0.009, 0.011, 0.989, 0.991])
        assert lo_a - 1e-9 <= r["lo"] <= lo_b + 1e-9, c
        assert hi_a - 1e-9 <= r["hi"] <= hi_b + 1e-9, c


def test_hist_by_class_counts(spark, sf001):
    p = brute.panel(sf001)
    lab = p[p.cc_conversion_next_1m.isin([0, 1])]
    rows = profiling.hist_by_class(spark, sf001).toPandas()
    for c, part in rows.groupby("column"):
        v = lab[[c, "cc_conversion_next_1m"]].dropna()
        edges = np.linspace(v[c].min(), v[c].max(), 21)
        b = np.clip(np.searchsorted(edges[1:-1], v[c].values, side="right") + 1, 1, 20)
        ref = pd.DataFrame({"bin": b, "y": v.cc_conversion_next_1m.values}).value_counts().to_dict()
        got = {(int(r.bin), int(r.y)): int(r["count"]) for _, r in part.iterrows()}
        assert got == {(int(k[0]), int(k[1])): int(n) for k, n in ref.items()}, c


def test_monitor_scores_against_pandas(spark, sf001):
    p = brute.panel(sf001)
    lab = p[p.cc_conversion_next_1m.isin([0, 1])][["customer_id", "month", "cc_conversion_next_1m"]]
    s = pd.read_parquet(f"{sf001}/score_log.parquet").drop_duplicates("score_id")
    s = s[s.score.notna() & ~np.isnan(s.score.astype(float))]
    s["month"] = pd.to_datetime(s.snapshot_month).dt.to_period("M").astype(str)
    j = s.merge(lab, on=["customer_id", "month"])
    got = {(r["model_version"], r["month"]): r for r in monitoring.monitor_scores(spark, sf001).collect()}
    for v, part in j.groupby("model_version"):
        first = part.month.min()
        for m, mp in part.groupby("month"):
            r = got[(v, m)]
            assert r["n"] == len(mp) and r["positives"] == int(mp.cc_conversion_next_1m.sum())
            expected = 0.0 if m == first else brute.psi(part[part.month == first].score, mp.score, floor_actual=True)
            assert abs(r["psi"] - expected) < 1e-9, (v, m)


def test_woe_trend_monotonic_flag(spark, sf001):
    t = scorecard.woe_trend(spark, sf001).toPandas()
    assert t.feature.nunique() == 6
    for f, part in t.groupby("feature"):
        w = part.sort_values("bin").woe.values
        d = np.diff(w)
        assert bool(part.monotonic.iloc[0]) == bool((d >= 0).all() or (d <= 0).all())
        assert list(part.sort_values("bin").bin) == list(range(1, len(part) + 1))


def test_segment_score_psi(spark, sf001):
    p = brute.panel(sf001)
    seg = p[["customer_id", "month", "segment"]].copy()
    seg["segment"] = seg.segment.fillna("UNKNOWN").map(lambda x: x if x == "UNKNOWN" else x.strip(" \t\n\u00a0").upper())
    s = pd.read_parquet(f"{sf001}/score_log.parquet").drop_duplicates("score_id")
    s = s[(s.model_version == "ccp-2.3") & s.score.notna() & ~np.isnan(s.score.astype(float))]
    s["month"] = pd.to_datetime(s.snapshot_month).dt.to_period("M").astype(str)
    j = s.merge(seg, on=["customer_id", "month"])
    got = {(r["segment"], r["month"]): r for r in monitoring.segment_score_psi(spark, sf001).collect()}
    assert len(got) == j.groupby(["segment", "month"]).ngroups
    for (g, m), part in list(j.groupby(["segment", "month"]))[::7]:
        e = j[(j.segment == g) & (j.month <= "2025-10")].score
        expected = brute.psi(e, part.score) if len(e) else None
        r = got[(g, m)]
        assert r["n"] == len(part)
        if expected is None:
            assert r["psi"] is None
        elif np.isinf(expected):
            assert r["psi"] == expected
        else:
            assert abs(r["psi"] - expected) < 1e-9, (g, m)
