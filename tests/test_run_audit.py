"""Repeating a finished run, searches in rounds and permutation importance."""

import numpy as np
import pytest

from propensia.plans import modelling
from propensia.plans.modelling import RunConfig


@pytest.fixture(scope="module")
def run_dir(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    modelling.train_propensity_model(spark, sf001, RunConfig(n_trials=2, algorithms=["LightGBM", "LogisticRegression"], hpo_overrides={"LightGBM": {"max_depth": [3, 4]}}), out_dir=path)
    return path


def test_round_log():
    def trial(number, trial_id, value):
        return {"round": number, "trial_id": trial_id, "algorithm": f"a{number}{trial_id}", "oot": {"pr_auc": value}}

    results = [trial(1, 0, 0.2), trial(1, 1, 0.1), trial(2, 0, 0.2), trial(2, 1, 0.206), trial(3, 0, 0.206), trial(3, 1, None)]
    assert modelling.round_log(results, RunConfig(max_rounds=5)) == [
        (1, 2, 0.2, None, "a10", True), (2, 2, 0.206, 0.006, "a21", True), (3, 2, 0.206, 0.0, "a21", False),
    ]
    assert modelling.round_log(results[:2], RunConfig(max_rounds=1)) == [(1, 2, 0.2, None, "a10", False)]


def test_later_rounds_try_new_parameters():
    config = RunConfig(n_trials=30, algorithms=["RandomForest"], hpo_overrides={"RandomForest": {"n_estimators": [100, 200], "max_depth": [4, 5], "min_samples_leaf": [1, 20]}})
    plans = [modelling.trial_plan(RunConfig(**vars(config) | {"round": n}), ["RandomForest"]) for n in (1, 2)]
    assert not [p for _, _, p in plans[1] if p in [q for _, _, q in plans[0]]]


def test_search_in_rounds(spark, sf001, tmp_path):
    config = RunConfig(n_trials=1, algorithms=["LogisticRegression"], max_rounds=2)
    rows = modelling.search_in_rounds(spark, sf001, config, str(tmp_path)).collect()
    assert [r["continue"] for r in rows] == [True, False] and rows[1].best_oot >= rows[0].best_oot
    assert spark.read.parquet(str(tmp_path / "search_log")).count() == 2 and (tmp_path / "winner").exists()
    assert len(modelling.read_trial_log(spark, str(tmp_path / "trials"), 2)) == 1
