"""Archived runs and saved month summaries, against plain statements of the same figures."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensia.plans import runs, summaries, tables, trials, usage
from tests import brute


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_runs_compared(spark, data_root, tmp_path, which):
    d = f"{data_root}/{which}"
    base = str(tmp_path / "runs")
    got = {r["run_id"]: r for r in runs.compare_runs(spark, d, base).collect()}
    ranked = trials.ranked_trials(trials.distinct_trials(tables.trial_log(spark, d))).toPandas()
    cost = usage.llm_cost_report(spark, d).toPandas()
    assert set(got) == set(ranked.run_id) | set(cost.run_id)
    tops = ranked[ranked["rank"] == 1].set_index("run_id")
    for run_id, r in got.items():
        own, paid = ranked[ranked.run_id == run_id], cost[cost.run_id == run_id]
        assert (r["trials"], r["failed"]) == (len(own), own.cv_score.isna().sum())
        assert (r["calls"], r["total_tokens"]) == (paid.calls.sum(), paid.total_tokens.sum())
        assert abs(r["est_cost_usd"] - paid.est_cost_usd.sum()) < 1e-9
        if len(own):
            top = tops.loc[run_id]
            earlier = tops[(tops.index < run_id) & (tops.primary_metric == top.primary_metric)].primary_value.max()
            gain = top.primary_value - earlier
            assert r["best_algorithm"] == top.algorithm
            assert (r["gain"] is None and pd.isna(gain)) or abs(r["gain"] - gain) < 1e-12
    one = sorted(got)[0]
    again = runs.archive_runs(tables.trial_log(spark, d), tables.llm_calls(spark, d), base)
    files = runs.of_runs(again, [one]).select(F.input_file_name()).distinct().collect()
    assert files and all(f"run={one}" in f[0] for f in files)
    assert set(runs.run_comparison(again, tables.price_list(spark, d)).collect()) == set(got.values())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_windows_from_saved_months(spark, data_root, tmp_path, which):
    d, path = f"{data_root}/{which}", str(tmp_path / "months")
    raw = tables.raw_panel(spark, d)
    early = summaries.add_new_months(raw.where("snapshot_month < '2025-11-01'"), path)
    assert early and max(early) == "2025-10"
    assert summaries.add_new_months(raw, path) == ["2025-11", "2025-12"]
    got = summaries.profile_windows(summaries.saved_summaries(spark, path), (1, 3, 6)).toPandas()
    p = brute.panel(d)
    names = brute.features(p)[0]
    months = sorted(p.month.unique())
    assert len(got) == len(names) * len(months) * 3
    for r in got[got.feature.isin(names[::7])].itertuples():
        first = str(pd.Period(r.end_month, "M") - (r.months - 1))
        x = p[(p.month >= first) & (p.month <= r.end_month)][r.feature]
        v = x.dropna().astype(float)
        assert (r.n, r.n_null) == (len(x), len(x) - len(v))
        assert abs(r.n_distinct_approx - v.nunique()) <= max(1, 0.1 * v.nunique())
        for q, value in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert pd.isna(value) if v.empty else (v < value).mean() <= q + 0.005 and (v <= value).mean() >= q - 0.005
