"""Search planning rules: parameter ranges, trial split, winner choice, estimator mapping."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from propensia.operators import boosting
from propensia.operators.boosting import BoostedTrees, BoostedTreesModel
from propensia.operators.ranking import ranking_metrics
from propensia.plans import modelling as M


def test_sample_params_ranges():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lr = M.sample_params("LogisticRegression", rng)
        assert 1e-3 <= lr["C"] <= 10
        rf = M.sample_params("RandomForest", rng)
        assert rf["n_estimators"] in {100, 200, 300, 400, 500} and 4 <= rf["max_depth"] <= 16 and 1 <= rf["min_samples_leaf"] <= 50
        gb = M.sample_params("XGBoost", rng)
        assert gb["n_estimators"] in {200, 300, 400, 500, 600} and 0.02 <= gb["learning_rate"] <= 0.2 and 3 <= gb["max_depth"] <= 10
        hg = M.sample_params("HistGradientBoosting", rng)
        assert set(hg) == {"learning_rate", "max_depth"} and 2 <= hg["max_depth"] <= 8


def test_overrides_apply_only_when_valid():
    rng = np.random.default_rng(1)
    p = M.sample_params("LightGBM", rng, {"LightGBM": {"max_depth": [3, 4], "learning_rate": [0.5, 0.1], "num_leaves": [8, 64]}})
    assert p["max_depth"] in (3.0, 4.0) and 0.02 <= p["learning_rate"] <= 0.2 and "num_leaves" not in p


def test_trial_plan_split_and_determinism():
    cfg = M.RunConfig(n_trials=20)
    plan = M.trial_plan(cfg, ["LightGBM", "XGBoost", "RandomForest"])
    algos = [a for _, a, _ in plan]
    assert len(plan) == 20 and algos.count("LightGBM") == 7 and algos.count("XGBoost") == 7 and algos.count("RandomForest") == 6
    assert [t for t, _, _ in plan] == list(range(20))
    assert M.trial_plan(cfg, ["LightGBM", "XGBoost", "RandomForest"]) == plan
    few = M.trial_plan(M.RunConfig(n_trials=2), ["LightGBM", "XGBoost", "RandomForest"])
    assert [a for _, a, _ in few] == ["LightGBM", "XGBoost", "RandomForest"]


def test_winner_by_oot_primary_tie_lowest_trial():
    res = [
        {"trial_id": 0, "oot": {"pr_auc": 0.3}},
        {"trial_id": 1, "oot": {"pr_auc": 0.5}},
        {"trial_id": 2, "oot": {"pr_auc": 0.5}},
        {"trial_id": 3, "oot": {"pr_auc": None}},
    ]
    assert M.winner(res)["trial_id"] == 1


def test_estimator_mapping_and_weights(spark):
    lr = M.build_estimator("LogisticRegression", {"C": 2.0}, 1000, True, 42)
    assert isinstance(lr, LogisticRegression) and abs(lr.getRegParam() - 1 / 2000) < 1e-15 and lr.getWeightCol() == "weight"
    rf = M.build_estimator("RandomForest", {"n_estimators": 300, "max_depth": 8, "min_samples_leaf": 5}, 1000, False, 42)
    assert isinstance(rf, RandomForestClassifier) and rf.getNumTrees() == 300 and not rf.isSet("weightCol")
    gb = M.build_estimator("GradientBoosting", {"learning_rate": 0.1, "max_depth": 3}, 1000, True, 42)
    assert isinstance(gb, BoostedTrees) and not gb.weighted
    xg = M.build_estimator("XGBoost", {"n_estimators": 400, "learning_rate": 0.1, "max_depth": 6}, 1000, True, 42)
    assert (xg.trees, xg.depth, xg.rate, xg.weighted) == (400, 6, 0.1, True)


def test_run_is_judged_and_backtested(spark, sf001, tmp_path):
    cfg = M.RunConfig(n_trials=1, algorithms=["LogisticRegression"], parallelism=1)
    found = M.run_validation_findings(spark, sf001, cfg, str(tmp_path)).collect()
    assert found and len({r.verdict for r in found}) == 1 and len({r.rule for r in found}) == len(found)
    months = {r.month: r for r in M.score_backtest(spark, sf001, f"{tmp_path}/bundle").collect()}
    assert [months[m].window for m in ("2025-01", "2025-10", "2025-11", "2025-12")] == ["train", "train", "oot", "oot"]
    scored = M.score_accounts(spark, sf001, f"{tmp_path}/bundle")
    assert months["2025-12"].n_scored == scored.count() >= months["2025-12"].n > months["2025-12"].positives > 0
    assert months["2025-11"].roc_auc > 0.6


def test_prepared_matrix_laws(spark, sf001):
    m = M.prepare_model_matrix(spark, sf001).toPandas()
    train, oot = m[m.split == "train"], m[m.split == "oot"]
    assert train.groupby("customer_id").fold.nunique().max() == 1
    assert set(train.fold) == set(range(5)) and set(oot.fold) == {-1}
    assert set(train.label) <= {0.0, 1.0} and set(oot.label) <= {0.0, 1.0}
    widths = {len(v) for v in m.features}
    assert len(widths) == 1
    pos = train.label.mean()
    assert train[train.label == 1].weight.iloc[0] > train[train.label == 0].weight.iloc[0] if pos < 0.4 else True


def test_trial_log_is_kept_by_round_and_configuration(spark, tmp_path):
    import pytest

    log = str(tmp_path / "trials")
    assert M.read_trial_log(spark, log) == {}
    cfg = M.RunConfig(n_trials=1, algorithms=["LogisticRegression"])
    (trial, algo, params), = M.trial_plan(cfg, cfg.algorithms)
    done = {"round": 1, "trial_id": trial, "algorithm": algo, "params": params, "cv_score": 0.1, "cv_std": 0.0, "oot": {"pr_auc": 0.2}}
    M.append_trial(spark, log, done)
    M.append_trial(spark, log, done | {"round": 2, "cv_score": 0.3})
    assert M.read_trial_log(spark, log)[trial]["cv_score"] == 0.1
    assert M.read_trial_log(spark, log, 2)[trial]["cv_score"] == 0.3
    assert len(M.run_search(None, cfg, M.read_trial_log(spark, log))) == 1
    with pytest.raises(ValueError):
        M.run_search(None, M.RunConfig(n_trials=1, seed=7, algorithms=["LogisticRegression"]), M.read_trial_log(spark, log))
    with pytest.raises(Exception, match="(?i)parquet|schema|file"):
        (tmp_path / "bad").mkdir()
        (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
        M.read_trial_log(spark, str(tmp_path / "bad"))


def test_boosted_model_holds_every_tree_and_uses_every_row(spark, tmp_path):
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 3))
    y = (x[:, 0] * x[:, 1] + rng.normal(size=600) / 4 > 0).astype(float)
    rows = spark.createDataFrame([(k, Vectors.dense(v), float(t), 1.0) for k, (v, t) in enumerate(zip(x, y))], ["id", "features", "label", "weight"])
    params = {"n_estimators": 200, "learning_rate": 0.1, "max_depth": 3}
    model = M.build_estimator("LightGBM", params, 500, True, 1).fit(rows.where("id < 500"))
    assert model.n_trees == 200
    model.save(spark, str(tmp_path / "model"))
    scored = M.positive_score(BoostedTreesModel.load(spark, str(tmp_path / "model")).transform(rows)).select("id", "score").toPandas().set_index("id").score
    assert np.allclose(scored.sort_index(), model.score(x))
    assert ((scored.sort_index()[500:] > 0.5) == (y[500:] == 1)).mean() > 0.8
    assert model.importances(3)[2] < model.importances(3)[:2].min()
    # with one leaf a tree, the score is the share of positives among all rows given
    flat = BoostedTrees(trees=50, depth=0, rate=0.5).fit(rows)
    assert np.allclose(flat.score(x), y.mean(), atol=1e-3)
    one_class = BoostedTrees(trees=3, depth=2, rate=0.5).fit(rows.where("label = 1"))
    assert (one_class.score(x) > 0.99).all()


def test_boosted_model_does_not_depend_on_the_order_of_rows(spark):
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(5)
    data = [(Vectors.dense(rng.normal(size=6).round(1)), float(rng.random() < 0.3), 1.0 + k % 2) for k in range(3000)]
    fit = BoostedTrees(trees=60, depth=5, rate=0.1, max_rows=2000).fit
    one, two = (fit(spark.createDataFrame(rows, ["features", "label", "weight"]).repartition(n)).nodes for rows, n in ((data, 2), (data[::-1], 7)))
    assert one.equals(two)


def test_search_ends_at_the_round_cap_or_without_improvement(spark, tmp_path, monkeypatch):
    gains = {1: 0.20, 2: 0.21, 3: 0.212, 4: 0.4}
    monkeypatch.setattr(M, "run_search", lambda prep, config, done, log: [{"round": config.round, "trial_id": 0, "oot": {"pr_auc": gains[config.round]}}])
    rounds = [len(M.search_rounds(spark, None, M.RunConfig(max_rounds=n), str(tmp_path / "log"))) for n in (1, 2, 4)]
    assert rounds == [1, 2, 3]


def test_trees_are_the_same_however_they_are_counted(monkeypatch):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(900, 12)), (rng.random(900) < 0.3).astype(float)
    found = []
    for few in (0, boosting._FEW_CODES):
        monkeypatch.setattr(boosting, "_FEW_CODES", few)
        found.append(boosting.grow(x, y, np.ones(900), 20, 6, 0.1, 5.0))
    assert found[0].equals(found[1]) and found[0].tree.max() == 20


def test_folds_are_judged_together_as_each_alone(spark):
    rng = np.random.default_rng(4)
    rows = [(fold, round(rng.random(), 2), int(fold < 2 and rng.random() < 0.4)) for fold in (-1, 0, 1, 2) for _ in range(80)]
    folds = [spark.createDataFrame([r for r in rows if r[0] == fold], "fold int, score double, y int") for fold in (-1, 0, 1, 2)]
    together = M.fold_metrics(folds)
    for fold, own in zip((-1, 0, 1), folds):
        alone = ranking_metrics(own).first()
        assert all(np.isclose(together[fold][name], alone[name]) for name in ("roc_auc", "pr_auc", "ks", "gini", "threshold", "f1"))
    # a fold of one class and a fold without rows have no metrics
    assert together[2]["pr_auc"] is None and together[3]["pr_auc"] is None
