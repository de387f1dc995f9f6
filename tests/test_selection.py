"""Selection gates on the cleaned training rows against pandas statements."""

import numpy as np

from propensia.plans import selection, tables
from propensia.plans.selection import average_linkage_clusters, cleaned_train
from tests import brute


def _ct(spark, d):
    ctr = cleaned_train(tables.panel(spark, d))
    return ctr, ctr.ct.toPandas()


def test_iv_filter_matches_pandas(spark, sf001):
    ctr, ct = _ct(spark, sf001)
    got = {r["feature"]: r for r in selection.iv_filter(spark, sf001).collect()}
    hyg = {r["feature"]: r["reason"] for r in selection.hygiene_filter(spark, sf001).collect()}
    assert set(got) == {f for f, r in hyg.items() if r is None}
    for f, r in got.items():
        expected = brute.iv(ct[f], ct.cc_conversion_next_1m, f in ctr.categorical)
        assert abs(r["iv"] - expected) < 1e-9, f
        assert r["kept"] == (r["iv"] >= 0.02) and r["suspicious"] == (r["iv"] > 0.5)
    assert got["cc_application_flag_next_1m"]["suspicious"]


def test_hygiene_reasons(spark, sf001):
    ctr, ct = _ct(spark, sf001)
    hyg = {r["feature"]: r["reason"] for r in selection.hygiene_filter(spark, sf001).collect()}
    for f in ctr.numeric + ctr.categorical:
        v = ct[f]
        nd = v.dropna().nunique()
        if nd <= 1:
            assert hyg[f] == "constant", f
        elif v.isna().mean() > 0.7:
            assert hyg[f] == "high_missing", f
        elif f in ctr.categorical and nd > 50:
            assert hyg[f] == "high_cardinality", f
        else:
            assert hyg[f] is None, f


def test_corr_prune_pairs_matches_pandas(spark, sf001):
    ctr, ct = _ct(spark, sf001)
    got = {(r["col_a"], r["col_b"]): r for r in selection.corr_prune_pairs(spark, sf001).collect()}
    num = ctr.numeric
    c = ct[num].astype(float).corr().abs().fillna(0.0)
    ty = ct[num].astype(float).corrwith(ct.cc_conversion_next_1m.astype(float)).abs().fillna(0.0)
    expected = {}
    for i, a in enumerate(num):
        for b in num[i + 1:]:
            if c.loc[a, b] > 0.85:
                expected[(a, b)] = (a, b) if ty[a] < ty[b] else (b, a)
    assert set(got) == set(expected)
    for k, (drop, keep) in expected.items():
        assert got[k]["dropped"] == drop and got[k]["kept"] == keep


def test_average_linkage_merges_only_close_groups():
    d = np.array([[0, 0.05, 0.9, 0.9], [0.05, 0, 0.9, 0.9], [0.9, 0.9, 0, 0.08], [0.9, 0.9, 0.08, 0]])
    labels = average_linkage_clusters(d, 0.10)
    assert labels[0] == labels[1] and labels[2] == labels[3] and labels[0] != labels[2]
    assert len(set(average_linkage_clusters(d, 0.01))) == 4


def test_select_features_counts_law(spark, sf001):
    rep = selection.select_features(spark, sf001).toPandas()
    funnel = {r["stage"]: r["n_features"] for r in selection.selection_funnel(spark, sf001).collect()}
    assert funnel["after_cluster"] == rep.dropped_by.isna().sum()
    assert funnel["features"] == len(rep)


def test_vif_of_columns_of_very_different_size(spark):
    import numpy as np

    from propensia.plans.selection import gram_vif

    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5)) + 1
    x[:, 3] = x[:, 0] + 0.3 * x[:, 1] + 0.1 * x[:, 4]
    scaled = x * np.array([1e7, 1e-5, 1.0, 1e3, 1e-3])
    gram = x.T @ x
    want = np.diag(gram) * np.diag(np.linalg.inv(gram + 0)) if np.linalg.matrix_rank(gram) == 5 else [None] * 5
    names = [f"c{k}" for k in range(5)]
    got = gram_vif(spark.createDataFrame(scaled.tolist(), names), names)
    assert [got[c] is None for c in names] == [w is None for w in want]
    free = gram_vif(spark.createDataFrame(scaled[:, :3].tolist(), names[:3]), names[:3])
    small = x[:, :3].T @ x[:, :3]
    assert np.allclose([free[c] for c in names[:3]], np.diag(small) * np.diag(np.linalg.inv(small)))
    zero = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], ["a", "b"])
    assert gram_vif(zero, ["a", "b"]) == {"a": None, "b": None}


def test_importance_gate_keeps_the_strongest_features(spark, monkeypatch):
    rng = np.random.default_rng(6)
    n = 600
    y = rng.integers(0, 2, n)
    rows = [
        (k, 1, int(y[k]), float(y[k] + rng.normal()), float(rng.normal()), "ab"[int(y[k] ^ (rng.random() < 0.2))], "cd"[int(rng.integers(2))])
        for k in range(n)
    ]
    df = spark.createDataFrame(rows, "id int, month int, y int, signal double, noise double, kind string, colour string")
    scores = selection.null_importance_scores(df, ["signal", "noise"], ["kind", "colour"], "y", ["id"], max_iter=5)
    assert scores[0][0] == "kind" and {f for f, *_ in scores} == {"signal", "noise", "kind", "colour"}
    assert all(abs(real - null - score) < 1e-12 for _, real, null, score in scores)

    monkeypatch.setattr(selection, "survivor_importance", lambda ctr, features, y: [(f, 0.0, 0.0, 0.0) for f in ("kind", "signal", "noise")])
    ctr = selection.CleanedTrain(df.drop("id", "month", "colour"), ["signal", "noise"], ["kind"], None)
    every = selection.select(ctr, "y", min_iv=0.0, top_k=3)
    assert set(every.selected) == {"signal", "noise", "kind"}
    two = selection.select(ctr, "y", min_iv=0.0, top_k=2)
    assert two.selected == ["signal", "kind"] and two.counts["after_cluster"] == 3 and two.counts["after_importance"] == 2
    assert {f: gate for f, gate, _, _ in two.report} == {"signal": None, "noise": "low_importance", "kind": None}


def test_average_linkage_matches_plain_means():
    rng = np.random.default_rng(9)
    for _ in range(20):
        d = rng.random((12, 12))
        d = (d + d.T) / 2
        np.fill_diagonal(d, 0)
        groups = [[k] for k in range(12)]
        while len(groups) > 1:
            height, a, b = min((d[np.ix_(g, h)].mean(), i, j) for i, g in enumerate(groups) for j, h in enumerate(groups) if i < j)
            if height > 0.4:
                break
            groups[a] += groups.pop(b)
        labels = average_linkage_clusters(d, 0.4)
        assert {frozenset(g) for g in groups} == {frozenset(np.flatnonzero(np.array(labels) == v).tolist()) for v in set(labels)}
