"""Model training on Spark ML: prepared matrices, customer-safe folds, seeded
parameter search, out-of-time evaluation, a saved bundle, scoring and resume.

Everything fitted (cleaning, bins, selection, encoders, scaler, models) sees
training months only. Folds never split a customer. Trials are independent
Spark ML fits over a persisted model matrix and run concurrently from a small
thread pool, so many short Spark jobs overlap instead of queueing.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.functions.columns import imbalance_tier, month_key
from propensia.operators.boosting import BoostedTrees, BoostedTreesModel
from propensia.operators.ordering import ordered_prefix
from propensia.operators.ranking import ranking_metrics
from propensia.plans import tables
from propensia.plans.cleaning import CleaningState
from propensia.plans.curation import build_alias_map, fingerprint
from propensia.plans.features import MinFreqEncoder, add_ratio_features, fit_min_frequency, scale_table
from propensia.plans.findings import Stability, findings_frame, highest_feature_psi, judge, reversals, score_shift
from propensia.plans.panel import DEFAULT_SPEC, DEFAULT_WINDOWS, Windows, in_months, labelled
from propensia.plans.selection import CleanedTrain, SelectionResult, cleaned_train, select
from propensia.session import materialize, scratch_path

# imbalance tier -> shortlisted algorithms
TIER_ALGORITHMS = {
    "balanced": ["LogisticRegression", "RandomForest", "LightGBM"],
    "mild": ["LightGBM", "LogisticRegression"],
    "moderate": ["LightGBM", "XGBoost"],
    "severe": ["LightGBM", "XGBoost"],
    "extreme": ["XGBoost", "LightGBM"],
    "unknown": ["LightGBM", "LogisticRegression"],
}
BOOSTED = ("LightGBM", "XGBoost", "GradientBoosting", "HistGradientBoosting")
WEIGHTED = ("LogisticRegression", "RandomForest", "LightGBM", "XGBoost")
_METRICS = ("roc_auc", "pr_auc", "ks", "gini", "threshold", "precision", "recall", "f1")
OOT_KEY = {"PR_AUC": "pr_auc", "ROC_AUC": "roc_auc", "KS": "ks", "F1": "f1", "Recall": "recall", "Precision": "precision"}


@dataclass
class RunConfig:
    windows: Windows = DEFAULT_WINDOWS
    primary_metric: str = "PR_AUC"
    seed: int = 42
    n_trials: int = 20
    algorithms: list[str] | None = None
    parallelism: int = 8
    round: int = 1
    max_rounds: int = 1
    min_improvement: float = 0.005
    hpo_overrides: dict = field(default_factory=dict)
    rows_per_partition: int = 100_000
    boosted_rows: int = 1_000_000


@dataclass(frozen=True)
class Span:
    """Range of one parameter: whole numbers ``step`` apart, or log-uniform if ``step`` is 0."""

    low: float
    high: float
    step: int = 0

    def within(self, bounds: object) -> Span:
        """The same kind of range between other bounds, if these are two rising numbers."""
        match bounds:
            case [int() | float() as low, int() | float() as high] if low < high:
                return Span(low, high, self.step)
        return self

    def draw(self, rng: np.random.Generator) -> float:
        if not self.step:
            return float(np.exp(rng.uniform(np.log(self.low), np.log(self.high))))
        return float(self.low + self.step * rng.integers(0, (self.high - self.low) // self.step + 1))


_BOOSTED_SPACE = {"n_estimators": Span(200, 600, 100), "learning_rate": Span(0.02, 0.2), "max_depth": Span(3, 10, 1)}
_PLAIN_BOOSTED_SPACE = {"learning_rate": Span(0.02, 0.2), "max_depth": Span(2, 8, 1)}
SEARCH_SPACES: dict[str, dict[str, Span]] = {
    "LogisticRegression": {"C": Span(1e-3, 10.0)},
    "RandomForest": {"n_estimators": Span(100, 500, 100), "max_depth": Span(4, 16, 1), "min_samples_leaf": Span(1, 50, 1)},
    "LightGBM": _BOOSTED_SPACE,
    "XGBoost": _BOOSTED_SPACE,
    "GradientBoosting": _PLAIN_BOOSTED_SPACE,
    "HistGradientBoosting": _PLAIN_BOOSTED_SPACE,
}


def sample_params(algo: str, rng: np.random.Generator, overrides: dict | None = None) -> dict[str, float]:
    """One parameter set from the algorithm's search space, narrowed or widened by valid overrides."""
    bounds = (overrides or {}).get(algo, {})
    return {name: span.within(bounds.get(name)).draw(rng) for name, span in SEARCH_SPACES[algo].items()}


def build_estimator(algo: str, params: dict, n_train: int, weighted: bool, seed: int, boosted_rows: int = 1_000_000):
    """Estimator for an algorithm name; all boosted families map to :class:`BoostedTrees`,
    whose fits take at most ``boosted_rows`` rows."""
    common = {"featuresCol": "features", "labelCol": "label"}
    if weighted and algo in WEIGHTED:
        common["weightCol"] = "weight"
    if algo == "LogisticRegression":
        # C-scaled L2 penalty: regParam = 1 / (C * total weight), no internal standardisation
        return LogisticRegression(regParam=1.0 / (params["C"] * max(n_train, 1)), elasticNetParam=0.0, maxIter=200, standardization=False, **common)
    if algo == "RandomForest":
        return RandomForestClassifier(
            numTrees=int(params["n_estimators"]), maxDepth=int(params["max_depth"]),
            minInstancesPerNode=int(params["min_samples_leaf"]), seed=seed, **common,
        )
    if algo in BOOSTED:
        return BoostedTrees(
            trees=int(params.get("n_estimators", 100)), depth=int(params["max_depth"]), rate=float(params["learning_rate"]),
            weighted="weightCol" in common, seed=seed, max_rows=boosted_rows,
        )
    raise ValueError(f"unknown algorithm {algo!r}")


def positive_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("score", F.element_at(vector_to_array("probability"), 2))


# ---------------------------------------------------------------------------
# folds and weights
# ---------------------------------------------------------------------------
def assign_group_folds(rows: DataFrame, k: int, seed: int = 42, group: str = DEFAULT_SPEC.group) -> DataFrame:
    """(group, fold): customers ordered by row count (desc) then a seeded hash, dealt to folds
    in a serpentine, so fold sizes differ by at most the largest customer's row count."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    n_groups = sizes.count()
    k = max(2, min(k, n_groups))
    ranked = ordered_prefix(sizes.withColumn("_h", F.xxhash64(group, F.lit(seed))), [], [F.col("_size").desc(), F.col("_h"), F.col(group)])
    rnd = (F.col("_pos") / k).cast("long")
    i = (F.col("_pos") % k).cast("int")
    fold = F.when(rnd % 2 == 0, i).otherwise(F.lit(k - 1) - i)
    return ranked.select(group, fold.alias("fold"))


def assign_stratified_folds(rows: DataFrame, y: str, key: Sequence[str], k: int, seed: int = 42) -> DataFrame:
    """Per class, rows in seeded hash order dealt round-robin to k folds."""
    hashed = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in key], F.lit(seed)))
    ranked = ordered_prefix(hashed, [y], [F.col("_h"), *[F.col(c) for c in key]])
    return ranked.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def class_weight_table(rows: DataFrame, y: str = DEFAULT_SPEC.target) -> DataFrame:
    """(y, n_c, weight = n / (2 n_c), applied = tier is not balanced)."""
    c = rows.groupBy(F.col(y).cast("int").alias("y")).agg(F.count(F.lit(1)).alias("n_c"))
    tot = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("pos"))
    ratio = F.round(F.col("pos") / F.col("n"), 4)
    return c.crossJoin(tot).select(
        "y", "n_c", (F.col("n") / (2 * F.col("n_c"))).alias("weight"), (imbalance_tier(ratio) != "balanced").alias("applied")
    )


# ---------------------------------------------------------------------------
# prepared matrices
# ---------------------------------------------------------------------------
@dataclass
class Prepared:
    train: DataFrame
    oot: DataFrame
    feature_names: list[str]
    numeric: list[str]
    categorical: list[str]
    state: CleaningState
    selection: SelectionResult
    encoder: MinFreqEncoder
    scaler: dict[str, tuple[float, float]]
    ratios: list[str]
    tier: str
    pos_ratio: float | None
    fold_rows: dict[int, int]
    n_train: int

    @property
    def k_folds(self) -> int:
        return len(self.fold_rows)

    def matrix_columns(self) -> dict:
        return {
            "numeric": self.numeric, "categorical": self.categorical, "feature_names": self.feature_names,
            "encoder": self.encoder.columns, "scaler": self.scaler, "ratios": self.ratios,
        }


def encode_and_assemble(df: DataFrame, numeric: Sequence[str], encoder: MinFreqEncoder, scaler: dict) -> tuple[DataFrame, list[str]]:
    """Scaled numeric columns and one-hot indicators assembled into ``features``.

    Internal columns are numbered because category levels may differ only by
    case, which Spark column names do not distinguish.
    """
    exprs = []
    for c in numeric:
        x = F.col(c).cast("double")
        if c in scaler:
            mean, scale = scaler[c]
            x = (x - F.lit(mean)) / F.lit(scale)
        exprs.append(x)
    ind = encoder.indicator_columns()
    exprs.extend(ind.values())
    names = list(numeric) + list(ind)
    tmp = {f"_x_{i}": e for i, e in enumerate(exprs)}
    out = df.withColumns(tmp)
    out = VectorAssembler(inputCols=list(tmp), outputCol="features", handleInvalid="error").transform(out)
    return out.drop(*tmp.keys()), names


def in_fixed_order(rows: DataFrame, parts: int) -> DataFrame:
    """Panel rows dealt to partitions and ordered by their key, so that fits don't depend on how they arrived."""
    key = [DEFAULT_SPEC.group, DEFAULT_SPEC.date]
    return rows.repartition(parts, *key).sortWithinPartitions(*key)


def prepare(p: DataFrame, config: RunConfig) -> Prepared:
    spark = p.sparkSession
    ctr: CleanedTrain = cleaned_train(p, config.windows)
    sel = select(ctr)
    num = [f for f in sel.selected if f in ctr.numeric]
    cat = [f for f in sel.selected if f in ctr.categorical]
    encoder, _ = fit_min_frequency(ctr.ct, cat) if cat else (MinFreqEncoder({}), None)
    counts = ctr.ct.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(DEFAULT_SPEC.target) == 1).alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"])
    ratio = round(pos / n, 4) if n else None
    tier = "unknown" if ratio is None else ("balanced" if ratio >= 0.4 else "mild" if ratio >= 0.2 else "moderate" if ratio >= 0.05 else "severe" if ratio >= 0.01 else "extreme")
    algos = config.algorithms or TIER_ALGORITHMS[tier]
    scaler = {}
    if "LogisticRegression" in algos and num:
        scaler = {r["column"]: (float(r["mean"]), float(r["scale"])) for r in scale_table(ctr.ct, num).collect()}
    weighted = tier != "balanced"
    w1 = n / (2 * pos) if pos else 1.0
    w0 = n / (2 * (n - pos)) if n - pos else 1.0
    weight = F.when(F.col("label") == 1, F.lit(w1 if weighted else 1.0)).otherwise(F.lit(w0 if weighted else 1.0))
    k = 3 if tier in ("severe", "extreme") else 5
    folds = assign_group_folds(ctr.ct, k, config.seed)
    base = ctr.ct.withColumn("label", F.col(DEFAULT_SPEC.target).cast("double")).withColumn("weight", weight)
    train, names = encode_and_assemble(base.join(folds, DEFAULT_SPEC.group), num, encoder, scaler)
    parts = max(1, math.ceil(n / config.rows_per_partition))
    keep = [DEFAULT_SPEC.group, DEFAULT_SPEC.date, "label", "weight", "fold", "features"]
    train = in_fixed_order(train.select(*keep), parts).persist(StorageLevel.MEMORY_AND_DISK)
    oot_rows, _ = add_ratio_features(labelled(in_months(p, config.windows.oot)))
    oot_clean = ctr.state.transform(oot_rows).withColumn("label", F.col(DEFAULT_SPEC.target).cast("double")).withColumn("weight", weight)
    oot, _ = encode_and_assemble(oot_clean, num, encoder, scaler)
    oot = in_fixed_order(oot.withColumn("fold", F.lit(-1)).select(*keep), parts).persist(StorageLevel.MEMORY_AND_DISK)
    fold_rows = {int(r["fold"]): int(r["count"]) for r in train.groupBy("fold").count().collect()}
    oot.count()
    return Prepared(train, oot, names, num, cat, ctr.state, sel, encoder, scaler, ctr.ratios, tier, ratio, fold_rows, n)


# ---------------------------------------------------------------------------
# search
# ---------------------------------------------------------------------------
def held_out_scores(prep: Prepared, config: RunConfig, algo: str, params: dict, fold: int) -> DataFrame:
    """(fold, score, y) of the rows of one fold, scored by a fit on the other folds; -1 stands for the out-of-time rows."""
    size = prep.n_train - prep.fold_rows.get(fold, 0)
    model = build_estimator(algo, params, size, prep.tier != "balanced", config.seed, config.boosted_rows).fit(prep.train.where(F.col("fold") != fold))
    held_out = prep.oot if fold < 0 else prep.train.where(F.col("fold") == fold)
    return positive_score(model.transform(held_out)).select("fold", "score", F.col("label").cast("int").alias("y"))


def fold_metrics(scored: Iterable[DataFrame]) -> dict[int, dict[str, float | None]]:
    """Ranking metrics per fold, for all folds in one pass."""
    # the metrics read the scores twice
    found = {r["fold"]: r for r in ranking_metrics(materialize(reduce(DataFrame.union, scored)), groups=["fold"]).collect()}
    return defaultdict(lambda: dict.fromkeys(_METRICS), {fold: {k: None if r[k] is None else float(r[k]) for k in _METRICS} for fold, r in found.items()})


def trial_plan(config: RunConfig, algos: Sequence[str]) -> list[tuple[int, str, dict]]:
    """(trial_id, algorithm, params) of one round, deterministic in the seed; no earlier round has the same parameters."""
    tried = [trial[1:] for earlier in range(1, config.round) for trial in trial_plan(replace(config, round=earlier), algos)]
    base, rem = divmod(config.n_trials, len(algos))
    plan, tid = [], 0
    for i, algo in enumerate(algos):
        rng = np.random.default_rng([config.seed, config.round, i])
        for _ in range(max(1, base + (1 if i < rem else 0))):
            params = sample_params(algo, rng, config.hpo_overrides)
            while (algo, params) in tried:
                params = sample_params(algo, rng, config.hpo_overrides)
            plan.append((tid, algo, params))
            tid += 1
    return plan


def run_trial(prep: Prepared, config: RunConfig, trial_id: int, algo: str, params: dict) -> dict:
    """One trial; the fits of its folds and of all train rows are independent and run side by side."""
    key = OOT_KEY.get(config.primary_metric, "pr_auc")
    folds = range(-1, prep.k_folds)
    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        metrics = fold_metrics(pool.map(lambda fold: held_out_scores(prep, config, algo, params, fold), folds))
    oot, *held_out = (metrics[fold] for fold in folds)
    arr = np.array([m[key] if m[key] is not None else np.nan for m in held_out], dtype=float)
    return {
        "round": config.round, "trial_id": trial_id, "algorithm": algo, "params": params,
        "cv_score": float(np.nanmean(arr)) if np.isfinite(arr).any() else None,
        "cv_std": float(np.nanstd(arr)) if np.isfinite(arr).any() else None,
        "oot": oot,
    }


def run_search(
    prep: Prepared,
    config: RunConfig,
    done: dict[int, dict] | None = None,
    on_trial: Callable[[dict], None] | None = None,
    max_new_trials: int | None = None,
) -> list[dict]:
    """Run every planned trial not already in ``done``; results in trial order.

    ``max_new_trials`` stops after that many new trials (a time-boxed sitting);
    the returned list then holds only finished trials, and a later call with
    the same ``done`` log continues where this one stopped.
    """
    algos = config.algorithms or TIER_ALGORITHMS[prep.tier]
    plan = trial_plan(config, algos)
    done = dict(done or {})
    for trial_id, algo, params in plan:
        if (found := done.get(trial_id)) and (found["algorithm"], found["params"]) != (algo, params):
            raise ValueError(f"trial {trial_id} of round {config.round} was logged by a run with another configuration")
    todo = [t for t in plan if t[0] not in done]
    if max_new_trials is not None:
        todo = todo[:max_new_trials]

    def work(t):
        res = run_trial(prep, config, *t)
        if on_trial:
            on_trial(res)
        return res

    with ThreadPoolExecutor(max_workers=max(1, config.parallelism)) as pool:
        for res in pool.map(work, todo):
            done[res["trial_id"]] = res
    return [done[t[0]] for t in plan if t[0] in done]


def winner(results: Sequence[dict], primary: str = "PR_AUC") -> dict:
    """Best trial by the out-of-time metric; ties go to the earliest round, then to the lowest trial_id."""
    key = OOT_KEY.get(primary, "pr_auc")
    return max(results, key=lambda r: (r["oot"][key] if r["oot"][key] is not None else float("-inf"), -r.get("round", 1), -r["trial_id"]))


def search_rounds(spark: SparkSession, prep: Prepared, config: RunConfig, log_path: str) -> list[dict]:
    """Trials of up to ``max_rounds`` rounds, each with new parameter draws and logged under ``log_path``.

    The search ends early once a round lifts the best out-of-time metric by less than ``min_improvement``."""
    key = OOT_KEY.get(config.primary_metric, "pr_auc")
    results, best = [], float("-inf")
    for search_round in range(config.round, config.round + config.max_rounds):
        results += run_search(
            prep, replace(config, round=search_round), read_trial_log(spark, log_path, search_round), lambda r: append_trial(spark, log_path, r)
        )
        found = winner(results, config.primary_metric)["oot"][key] or 0.0
        if found - best < config.min_improvement:
            break
        best = found
    return results


TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("trial_id", T.IntegerType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("cv_score", T.DoubleType()),
        T.StructField("cv_std", T.DoubleType()),
        T.StructField("oot_metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def trial_row(r: dict) -> tuple:
    return (int(r["round"]), int(r["trial_id"]), r["algorithm"], {k: float(v) for k, v in r["params"].items()},
            r["cv_score"], r["cv_std"], {k: v for k, v in r["oot"].items() if v is not None})


def trials_frame(spark: SparkSession, results: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame([trial_row(r) for r in results], TRIAL_SCHEMA)


def append_trial(spark: SparkSession, log_path: str, r: dict) -> None:
    """Append one finished trial to the run's trial log (one folder per trial, rewritten idempotently)."""
    spark.createDataFrame([trial_row(r)], TRIAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{log_path.rstrip('/')}/round={r['round']:03d}/trial={r['trial_id']:05d}"
    )


def read_trial_log(spark: SparkSession, log_path: str, search_round: int = 1) -> dict[int, dict]:
    """Finished trials of one round by trial_id; none if the log doesn't exist yet."""
    try:
        log = spark.read.schema(TRIAL_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    rows = log.where(F.col("round") == search_round).collect()
    out = {}
    for r in rows:
        out[int(r["trial_id"])] = {
            "round": r["round"], "trial_id": r["trial_id"], "algorithm": r["algorithm"], "params": dict(r["params"]),
            "cv_score": r["cv_score"], "cv_std": r["cv_std"], "oot": dict(r["oot_metrics"] or {}),
        }
        for k in _METRICS:
            out[int(r["trial_id"])]["oot"].setdefault(k, None)
    return out


def leaderboard_frame(spark: SparkSession, results: Sequence[dict]) -> DataFrame:
    rows = [
        (int(r["trial_id"]), r["algorithm"], r["cv_score"], *[r["oot"].get(k) for k in ("roc_auc", "pr_auc", "ks", "gini", "precision", "recall", "f1")])
        for r in results
    ]
    schema = "trial_id int, algorithm string, cv_score double, oot_roc_auc double, oot_pr_auc double, oot_ks double, oot_gini double, oot_precision double, oot_recall double, oot_f1 double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# bundle, scoring, end-to-end run
# ---------------------------------------------------------------------------
def save_model(spark: SparkSession, model, path: str) -> None:
    if isinstance(model, BoostedTreesModel):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def write_json(spark: SparkSession, doc: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string").coalesce(1).write.mode("overwrite").text(path)


@dataclass
class Bundle:
    algorithm: str
    params: dict
    threshold: float
    meta: dict

    def save(self, spark: SparkSession, path: str, model) -> None:
        save_model(spark, model, f"{path.rstrip('/')}/model")
        doc = {"algorithm": self.algorithm, "params": self.params, "threshold": self.threshold, "meta": self.meta}
        write_json(spark, doc, f"{path.rstrip('/')}/bundle.json")

    @staticmethod
    def load(spark: SparkSession, path: str):
        doc = json.loads(spark.read.text(f"{path.rstrip('/')}/bundle.json").first()["value"])
        algo = doc["algorithm"]
        if algo == "LogisticRegression":
            from pyspark.ml.classification import LogisticRegressionModel as M
        elif algo == "RandomForest":
            from pyspark.ml.classification import RandomForestClassificationModel as M
        else:
            return Bundle(algo, doc["params"], doc["threshold"], doc["meta"]), BoostedTreesModel.load(spark, f"{path.rstrip('/')}/model")
        model = M.load(f"{path.rstrip('/')}/model")
        return Bundle(algo, doc["params"], doc["threshold"], doc["meta"]), model


def matrix_of(clean: DataFrame, columns: dict) -> DataFrame:
    """Cleaned rows with the ``features`` vector that a bundle's saved ``columns`` describe."""
    encoder = MinFreqEncoder({k: dict(v) for k, v in columns["encoder"].items()})
    return encode_and_assemble(clean, columns["numeric"], encoder, {k: tuple(v) for k, v in columns["scaler"].items()})[0]


def score_rows(rows: DataFrame, bundle: Bundle, model) -> DataFrame:
    """Re-apply ratios, cleaning, encoding and scaling of the bundle, then score; y is never read.

    Columns may carry their real names or the aliases saved with the bundle; the result has real names."""
    meta = bundle.meta
    rows = rows.withColumnsRenamed({alias: real for real, alias in meta["aliases"].items() if real not in rows.columns})
    state = CleaningState(**meta["state"])
    with_ratios, _ = add_ratio_features(rows)
    clean = state.transform(with_ratios)
    scored = positive_score(model.transform(matrix_of(clean, meta["columns"])))
    return scored.withColumn("label", (F.col("score") >= F.lit(float(bundle.threshold))).cast("int"))


def run_stability(prep: Prepared, train_scored: DataFrame, oot_scored: DataFrame, lift: DataFrame) -> Stability:
    rates = {r["fold"] < 0: r["rate"] for r in (
        prep.train.select(F.lit(0).alias("fold"), "label").unionByName(prep.oot.select("fold", "label"))
        .groupBy("fold").agg(F.avg("label").alias("rate")).collect()
    )}
    return Stability(
        train_rate=rates.get(False), oot_rate=rates.get(True), score_psi=score_shift(train_scored, oot_scored),
        highest_csi=highest_feature_psi(prep.train, prep.oot, len(prep.feature_names)),
        reversals=reversals([r["rate"] for r in lift.orderBy("decile").collect()]),
    )


def train_propensity_model(
    spark: SparkSession, tables_dir: str, config: RunConfig | None = None, out_dir: str | None = None, max_new_trials: int | None = None
) -> DataFrame:
    """End-to-end run; writes reports, trial log, leaderboard, lift table, findings and the bundle
    under ``out_dir`` and returns one row per trial.

    Trials already in ``out_dir``'s trial log are not rerun, so calling this
    again on the same ``out_dir`` resumes a stopped run. With
    ``max_new_trials`` the call stops early and returns the finished trials
    without choosing a winner."""
    from propensia.plans.evaluation import _decile_counts, lift_from_deciles
    from propensia.plans.profiling import target_profile, temporal_profile

    config = config or RunConfig()
    run = (out_dir or scratch_path(spark, "run")).rstrip("/")
    p = tables.curated(spark, tables_dir)
    write_json(spark, {"config": asdict(config), "panel": fingerprint(p).first()["digest"]}, f"{run}/run.json")
    target_profile(p).write.mode("overwrite").parquet(f"{run}/profile_target")
    temporal_profile(p).write.mode("overwrite").parquet(f"{run}/profile_temporal")
    prep = prepare(p, config)
    CleaningState.save(prep.state, spark, f"{run}/cleaning_state")
    spark.createDataFrame(prep.selection.report, "feature string, dropped_by string, iv double, suspicious boolean").write.mode("overwrite").parquet(f"{run}/selection")
    sizes = {"train": prep.train.count(), "oot": prep.oot.count()}
    spark.createDataFrame(list(sizes.items()), "split string, rows long").write.mode("overwrite").parquet(f"{run}/split")
    done = read_trial_log(spark, f"{run}/trials", config.round)
    results = run_search(prep, config, done, on_trial=lambda r: append_trial(spark, f"{run}/trials", r), max_new_trials=max_new_trials)
    if len(results) < len(trial_plan(config, config.algorithms or TIER_ALGORITHMS[prep.tier])):
        prep.train.unpersist()
        prep.oot.unpersist()
        return leaderboard_frame(spark, results).orderBy("trial_id")
    best = winner(results, config.primary_metric)
    leaderboard_frame(spark, results).write.mode("overwrite").parquet(f"{run}/leaderboard")
    weighted = prep.tier != "balanced"
    model = build_estimator(best["algorithm"], best["params"], prep.n_train, weighted, config.seed, config.boosted_rows).fit(prep.train)
    train_scored, oot_scored = (
        materialize(positive_score(model.transform(rows)).select(
            DEFAULT_SPEC.group, month_key(DEFAULT_SPEC.date).alias("month"), "score", F.col("label").cast("int").alias("y")
        ))
        for rows in (prep.train, prep.oot)
    )
    threshold = float(best["oot"].get("threshold") or 0.5)
    lift_from_deciles(_decile_counts(oot_scored)).write.mode("overwrite").parquet(f"{run}/lift_table")
    shift = run_stability(prep, train_scored, oot_scored, spark.read.parquet(f"{run}/lift_table"))
    findings = judge(best["oot"], OOT_KEY.get(config.primary_metric, "pr_auc"), prep.selection, sizes, shift)
    findings_frame(spark, findings).write.mode("overwrite").parquet(f"{run}/findings")
    aliases = build_alias_map(p.columns, DEFAULT_SPEC.target, DEFAULT_SPEC.date, DEFAULT_SPEC.group).forward
    meta = {"aliases": aliases, "train_months": config.windows.train, "oot_months": config.windows.oot, "state": json.loads(prep.state.to_json()), "columns": prep.matrix_columns(), "tier": prep.tier, "primary_metric": config.primary_metric}
    Bundle(best["algorithm"], best["params"], threshold, meta).save(spark, f"{run}/bundle", model)
    prep.train.unpersist()
    prep.oot.unpersist()
    return spark.read.parquet(f"{run}/leaderboard").orderBy("trial_id")


def run_validation_findings(spark: SparkSession, tables_dir: str, config: RunConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """A fresh training run judged by fixed rules: metrics, selection, split drift, stability and rank order."""
    run = (out_dir or scratch_path(spark, "run")).rstrip("/")
    train_propensity_model(spark, tables_dir, config, out_dir=run)
    return spark.read.parquet(f"{run}/findings")


def resume_training_run(spark: SparkSession, tables_dir: str, run_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Continue a stopped run in ``run_dir``: finished trials are read from its log, not rerun."""
    return train_propensity_model(spark, tables_dir, config, out_dir=run_dir)


def search_and_refit(spark: SparkSession, tables_dir: str, config: RunConfig, run: str) -> list[dict]:
    """All trials of a search on prepared matrices, each logged under ``run`` as it ends; the best is refitted on all train rows and saved."""
    prep = prepare(tables.curated(spark, tables_dir, months=config.windows.months), config)
    results = search_rounds(spark, prep, config, f"{run}/trials")
    best = winner(results, config.primary_metric)
    model = build_estimator(best["algorithm"], best["params"], prep.n_train, prep.tier != "balanced", config.seed, config.boosted_rows).fit(prep.train)
    save_model(spark, model, f"{run}/winner")
    prep.train.unpersist()
    prep.oot.unpersist()
    return results


def hyperparameter_search(spark: SparkSession, tables_dir: str, config: RunConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """The seeded search: one row per trial with cross-validated and out-of-time metrics."""
    results = search_and_refit(spark, tables_dir, config or RunConfig(), (out_dir or scratch_path(spark, "search")).rstrip("/"))
    rows = [
        (r["round"], r["trial_id"], r["algorithm"], {k: float(v) for k, v in r["params"].items()}, r["cv_score"], r["cv_std"],
         r["oot"].get("roc_auc"), r["oot"].get("pr_auc"), r["oot"].get("ks"), r["oot"].get("f1"))
        for r in results
    ]
    return spark.createDataFrame(
        rows,
        "round int, trial_id int, algorithm string, params map<string,double>, cv_score double, cv_std double, oot_roc_auc double, oot_pr_auc double, oot_ks double, oot_f1 double",
    )


def round_log(results: Sequence[dict], config: RunConfig) -> list[tuple]:
    """(round, trials, best_oot, improvement, best_algorithm, continue) of a search over several rounds."""
    key, rows, before = OOT_KEY.get(config.primary_metric, "pr_auc"), [], None
    for number in sorted({r["round"] for r in results}):
        best = winner([r for r in results if r["round"] <= number], config.primary_metric)
        found = best["oot"][key] or 0.0
        gain = None if before is None else found - before
        more = len(rows) + 1 < config.max_rounds and (gain is None or gain >= config.min_improvement)
        trials = sum(r["round"] == number for r in results)
        rows.append((number, trials, round(found, 5), None if gain is None else round(gain, 5), best["algorithm"], more))
        before = found
    return rows


def search_in_rounds(spark: SparkSession, tables_dir: str, config: RunConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """One row per round of a search that goes on while rounds improve the best out-of-time result.

    The rows are also written to ``out_dir`` as ``search_log``, beside the trials and the refitted winner."""
    config, run = config or RunConfig(max_rounds=2), (out_dir or scratch_path(spark, "rounds")).rstrip("/")
    rows = round_log(search_and_refit(spark, tables_dir, config, run), config)
    log = spark.createDataFrame(rows, "round int, trials bigint, best_oot double, improvement double, best_algorithm string, continue boolean")
    log.write.mode("overwrite").parquet(f"{run}/search_log")
    return log


def score_accounts(spark: SparkSession, tables_dir: str, bundle_path: str, month: str = "2025-12", out_dir: str | None = None) -> DataFrame:
    """Score every customer of ``month`` with a saved bundle; scores are written to ``out_dir``
    (default: a fresh folder under the checkpoint location) and read back."""
    bundle, model = Bundle.load(spark, bundle_path)
    rows = tables.panel(spark, tables_dir, months=[month])
    scored = score_rows(rows, bundle, model).select(DEFAULT_SPEC.group, DEFAULT_SPEC.date, "score", "label")
    path = (out_dir or scratch_path(spark, "scores")).rstrip("/")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.schema(scored.schema).parquet(path)


def score_backtest(spark: SparkSession, tables_dir: str, bundle_path: str) -> DataFrame:
    """Every panel month scored with a saved bundle: volumes and ranking metrics per month.

    All rows are scored; only those with a known 0/1 outcome are judged. ``window``
    tells whether the bundle's own run used the month as train or oot."""
    bundle, model = Bundle.load(spark, bundle_path)
    month = month_key(DEFAULT_SPEC.date)
    scored = materialize(
        score_rows(tables.panel(spark, tables_dir), bundle, model).select(month.alias("month"), "score", F.col(DEFAULT_SPEC.target).alias("y"))
    )
    known = F.col("y").isin(0, 1)
    volumes = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(known).alias("n"), F.count_if(F.col("y") == 1).alias("positives")
    )
    metrics = ranking_metrics(scored.where(known), groups=["month"]).select("month", "roc_auc", "pr_auc", "ks")
    both = (F.col("positives") > 0) & (F.col("positives") < F.col("n"))
    window = F.when(F.col("month").isin(bundle.meta["train_months"]), "train").when(F.col("month").isin(bundle.meta["oot_months"]), "oot")
    return volumes.join(metrics, "month", "left").select(
        "month", F.coalesce(window, F.lit("outside")).alias("window"), "n_scored", "n", "positives",
        *(F.when(both, F.col(m)).alias(m) for m in ("roc_auc", "pr_auc", "ks")),
    )


def feature_importance(spark: SparkSession, bundle_path: str, top: int = 20) -> DataFrame:
    """Top features of a bundle's model by normalised importance (|coefficient| for linear models)."""
    bundle, model = Bundle.load(spark, bundle_path)
    names = bundle.meta["columns"]["feature_names"]
    if bundle.algorithm == "LogisticRegression":
        raw = np.abs(model.coefficients.toArray())
    elif isinstance(model, BoostedTreesModel):
        raw = model.importances(len(names))
    else:
        raw = model.featureImportances.toArray()
    total = raw.sum()
    imp = raw / total if total > 0 else raw
    rows = sorted(((names[i], float(imp[i])) for i in range(len(names))), key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)], "rank int, feature string, importance double")


# ---------------------------------------------------------------------------
# data-plane jobs over the panel
# ---------------------------------------------------------------------------
def _labelled_train(spark: SparkSession, tables_dir: str, windows: Windows) -> DataFrame:
    return labelled(tables.panel(spark, tables_dir, months=windows.train))


def group_folds(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, seed: int = 42) -> DataFrame:
    rows = _labelled_train(spark, tables_dir, windows)
    from propensia.plans.profiling import imbalance_frame

    tier = imbalance_frame(rows).first()["tier"]
    k = 3 if tier in ("severe", "extreme") else 5
    return assign_group_folds(rows, k, seed)


def stratified_folds(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, seed: int = 42) -> DataFrame:
    rows = _labelled_train(spark, tables_dir, windows).select(DEFAULT_SPEC.group, DEFAULT_SPEC.date, F.col(DEFAULT_SPEC.target).alias("y"))
    counts = rows.groupBy("y").count().collect()
    rarer = min((int(r["count"]) for r in counts), default=0) if len(counts) == 2 else 0
    k = max(2, min(5, rarer))
    return assign_stratified_folds(rows, "y", [DEFAULT_SPEC.group, DEFAULT_SPEC.date], k, seed).select(
        DEFAULT_SPEC.group, DEFAULT_SPEC.date, "y", "fold"
    )


def class_weights(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    return class_weight_table(_labelled_train(spark, tables_dir, windows))


def cross_validate(
    spark: SparkSession, tables_dir: str, algorithm: str = "LogisticRegression", params: dict | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Per fold: held-out primary metric of one estimator configuration, with mean and population std."""
    config = config or RunConfig(algorithms=[algorithm])
    params = params or {"C": 1.0}
    prep = prepare(tables.curated(spark, tables_dir, months=config.windows.months), config)
    key = OOT_KEY.get(config.primary_metric, "pr_auc")

    with ThreadPoolExecutor(max_workers=max(1, config.parallelism)) as pool:
        metrics = fold_metrics(pool.map(lambda fold: held_out_scores(prep, config, algorithm, params, fold), range(prep.k_folds)))
    rows = [(fold, prep.fold_rows[fold], metrics[fold][key]) for fold in range(prep.k_folds)]
    vals = np.array([m if m is not None else np.nan for _, _, m in rows], dtype=float)
    mean, std = float(np.nanmean(vals)), float(np.nanstd(vals))
    prep.train.unpersist()
    prep.oot.unpersist()
    return spark.createDataFrame([(f, int(n), m, mean, std) for f, n, m in rows], "fold int, n bigint, metric double, mean double, std double")


def prepare_model_matrix(spark: SparkSession, tables_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Train and OOT model matrices (entity, month, split, label, weight, fold, features vector)."""
    config = config or RunConfig()
    prep = prepare(tables.curated(spark, tables_dir, months=config.windows.months), config)
    both = prep.train.withColumn("split", F.lit("train")).unionByName(prep.oot.withColumn("split", F.lit("oot")))
    out = materialize(both)
    prep.train.unpersist()
    prep.oot.unpersist()
    return out
