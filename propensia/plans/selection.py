"""Feature selection funnel on the cleaned training rows (CT).

CT = labelled training-month panel rows with the derived ratios added, then
cleaned with drop / clip / fill fitted on those same rows. Gates, in order:
hygiene (constant, mostly empty, high-cardinality text), information value
(drop below 0.02, flag above 0.5 as leakage suspects), correlation clustering
(average linkage on 1 - |corr|, keep the best IV per cluster) and, only when
more than ``top_k`` features survive, null importance.

Correlations and Gram matrices are single wide aggregates over CT; the k x k
results (k = number of features) are tiny and are clustered or inverted on
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import pearson
from propensia.operators.boosting import BoostedTrees
from propensia.operators.columnar import gram_matrix
from propensia.operators.longform import feature_stats
from propensia.operators.ordering import ordered_prefix
from propensia.operators.quantiles import DECILES
from propensia.plans import tables
from propensia.plans.cleaning import CleaningState, fit_cleaning
from propensia.plans.features import ratio_columns
from propensia.plans.panel import DEFAULT_SPEC, DEFAULT_WINDOWS, PanelSpec, Windows, feature_columns, in_months, labelled
from propensia.plans.scorecard import iv_table_of
from propensia.session import materialize, scratch_path


@dataclass
class CleanedTrain:
    ct: DataFrame
    numeric: list[str]
    categorical: list[str]
    state: CleaningState
    ratios: list[str] = field(default_factory=list)


def cleaned_train(
    p: DataFrame, windows: Windows = DEFAULT_WINDOWS, spec: PanelSpec = DEFAULT_SPEC, measures: Sequence[str] | None = None
) -> CleanedTrain:
    """CT with the fitted cleaning state; materialised because every gate reads it.

    The ratios are built from the columns ``measures`` (default: all)."""
    ratio_of = ratio_columns(p.columns if measures is None else measures)
    rows, ratios = labelled(in_months(p, windows.train, spec), spec).withColumns(ratio_of), list(ratio_of)
    num, cat = feature_columns(rows, spec)
    state = fit_cleaning(rows, num, cat)
    ct = materialize(state.transform(rows))
    num2, cat2 = feature_columns(ct, spec)
    return CleanedTrain(ct, num2, cat2, state, ratios)


def hygiene(
    ct: DataFrame, numeric: Sequence[str], categorical: Sequence[str], max_missing: float = 0.70, max_card: int = 50, stats: dict | None = None
) -> dict[str, str | None]:
    """First gate: reason per feature (constant, high_missing, high_cardinality) or None, first match wins."""
    stats = stats or feature_stats(ct, numeric, categorical)
    out = {}
    for f in list(numeric) + list(categorical):
        r = stats[f]
        d = int(r["nd"])
        if d <= 1:
            out[f] = "constant"
        elif r["rows"] and r["n_null"] / r["rows"] > max_missing:
            out[f] = "high_missing"
        elif f in categorical and d > max_card:
            out[f] = "high_cardinality"
        else:
            out[f] = None
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str], null_free: bool | None = None) -> np.ndarray:
    """|Pearson| matrix, NaN/undefined -> 0.

    Without NULLs one distributed Gramian pass (Spark ML ``Correlation``) gives
    all pairs; with NULLs each pair is correlated over its complete rows in a
    single wide aggregate.
    """
    cols = list(cols)
    k = len(cols)
    mat = np.eye(k)
    if k < 2:
        return mat
    if null_free is None:
        has_null = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols]).first()
        null_free = not any(has_null[c] for c in cols)
    if null_free:
        from pyspark.ml.stat import Correlation

        vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
        m = np.abs(Correlation.corr(vec, "_v").head()[0].toArray())
        m = np.nan_to_num(m, nan=0.0)
        np.fill_diagonal(m, 1.0)
        return m
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    row = df.agg(*[pearson(F.col(cols[i]), F.col(cols[j])).alias(f"c{i}_{j}") for i, j in pairs]).first()
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        v = 0.0 if v is None or np.isnan(v) else abs(v)
        mat[i, j] = mat[j, i] = v
    return mat


def average_linkage_clusters(dist: np.ndarray, threshold: float) -> list[int]:
    """Flat clusters of average-linkage (UPGMA) merges at height <= threshold."""
    apart, size, label = dist.astype(float), np.ones(len(dist)), np.arange(len(dist))
    np.fill_diagonal(apart, np.inf)
    while apart.size and apart.min() <= threshold:
        a, b = np.unravel_index(apart.argmin(), apart.shape)
        apart[a] = apart[:, a] = (size[a] * apart[a] + size[b] * apart[b]) / (size[a] + size[b])
        apart[b] = apart[:, b] = np.inf
        size[a] += size[b]
        label[label == b] = a
    return (np.unique(label, return_inverse=True)[1] + 1).tolist()


def cluster_prune_features(
    ct: DataFrame, numeric: Sequence[str], iv: dict[str, float], threshold: float = 0.90, null_free: bool | None = None
) -> list[tuple[str, int, bool]]:
    """(feature, cluster, kept) for the numeric features, in the given order."""
    numeric = list(numeric)
    if not numeric:
        return []
    corr = correlation_matrix(ct, numeric, null_free)
    labels = average_linkage_clusters(1.0 - corr, 1.0 - threshold)
    best: dict[int, str] = {}
    for f, lab in zip(numeric, labels):
        if lab not in best or iv.get(f, 0.0) > iv.get(best[lab], 0.0):
            best[lab] = f
    return [(f, lab, best[lab] == f) for f, lab in zip(numeric, labels)]


def shuffled_labels(rows: DataFrame, y: str, key: Sequence[str], seed: int) -> DataFrame:
    """Rows with ``y`` replaced by a seeded random permutation of the labels.

    Rows are put in a seeded hash order and each takes the label of the next
    row in that order (cyclically): a random relabelling that keeps the class
    counts, computed with a distributed ordering and one self-join.
    """
    h = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in key], F.lit(seed)))
    ranked = ordered_prefix(h, [], [F.col("_h"), *[F.col(c) for c in key]])
    n = rows.count()
    donor = ranked.select(((F.col("_pos") - 1 + n) % n).alias("_pos"), F.col(y).alias("_y_perm"))
    return ranked.join(donor, "_pos").withColumn(y, F.col("_y_perm")).drop("_y_perm", "_pos", "_h")


def null_importance_scores(
    ct: DataFrame, numeric: Sequence[str], categorical: Sequence[str], y: str, key: Sequence[str],
    n_runs: int = 1, seed: int = 42, max_iter: int = 100, depth: int = 3,
) -> list[tuple[str, float, float, float]]:
    """(feature, importance with the real target, mean importance with shuffled targets, difference), best first."""
    codes = [f"_code_{k}" for k in range(len(categorical))]
    if categorical:
        indexer = StringIndexer(inputCols=list(categorical), outputCols=codes, handleInvalid="keep").fit(ct)
        ct = indexer.transform(ct)
    vec = VectorAssembler(inputCols=[*numeric, *codes], outputCol="features", handleInvalid="error")
    trees = BoostedTrees(trees=max_iter, depth=depth, rate=0.1, weighted=False, seed=seed)

    def importances(df: DataFrame) -> np.ndarray:
        rows = vec.transform(df.select(*numeric, *codes, F.col(y).cast("double").alias("label")))
        gain = trees.fit(rows).importances(len(numeric) + len(codes))
        return gain / (gain.sum() or 1.0)

    real = importances(ct)
    nulls = np.mean([importances(shuffled_labels(ct, y, key, seed + r)) for r in range(n_runs)], axis=0)
    scores = [(f, float(r), float(n), float(r - n)) for f, r, n in zip([*numeric, *categorical], real, nulls, strict=True)]
    return sorted(scores, key=lambda s: (-s[3], s[0]))


@dataclass
class SelectionResult:
    report: list[tuple[str, str | None, float | None, bool]]
    selected: list[str]
    counts: dict[str, int]


def survivor_importance(ctr: CleanedTrain, features: Sequence[str], y: str, n_runs: int = 1, seed: int = 42) -> list[tuple[str, float, float, float]]:
    """``null_importance_scores`` of some features of the cleaned training rows."""
    numeric, categorical = ([f for f in kind if f in features] for kind in (ctr.numeric, ctr.categorical))
    return null_importance_scores(ctr.ct, numeric, categorical, y, [DEFAULT_SPEC.group, DEFAULT_SPEC.date], n_runs, seed)


def select(
    ctr: CleanedTrain, y: str = DEFAULT_SPEC.target, min_iv: float = 0.02, suspicious_iv: float = 0.5, corr_threshold: float = 0.90,
    top_k: int | None = 200,
) -> SelectionResult:
    """All gates in order; null importance runs only if more than ``top_k`` features are left (never if None)."""
    feats = ctr.numeric + ctr.categorical
    stats = feature_stats(ctr.ct, ctr.numeric, ctr.categorical, probs=DECILES)
    hyg = hygiene(ctr.ct, ctr.numeric, ctr.categorical, stats=stats)
    kept = [f for f in feats if hyg[f] is None]
    ivt = iv_table_of(ctr.ct, [f for f in ctr.numeric if f in kept], [f for f in ctr.categorical if f in kept], y, stats=stats)
    iv = {r["feature"]: float(r["iv"]) for r in ivt.collect()}
    after_iv = [f for f in kept if iv.get(f, 0.0) >= min_iv]
    num_after = [f for f in ctr.numeric if f in after_iv]
    null_free = all(stats[f]["n_null"] == 0 for f in num_after)
    clusters = cluster_prune_features(ctr.ct, num_after, iv, corr_threshold, null_free)
    redundant = {f for f, _, k in clusters if not k}
    distinct = selected = [f for f in after_iv if f not in redundant]
    if top_k is not None and len(distinct) > top_k:
        scores = survivor_importance(ctr, distinct, y)
        strongest = {f for f, *_ in scores[:top_k]}
        selected = [f for f in distinct if f in strongest]
    report = []
    for f in feats:
        if hyg[f] is not None:
            report.append((f, hyg[f], None, False))
        elif f not in after_iv:
            report.append((f, "low_iv", iv.get(f, 0.0), iv.get(f, 0.0) > suspicious_iv))
        elif f in redundant:
            report.append((f, "redundant", iv.get(f), iv.get(f, 0.0) > suspicious_iv))
        elif f not in selected:
            report.append((f, "low_importance", iv.get(f), iv.get(f, 0.0) > suspicious_iv))
        else:
            report.append((f, None, iv.get(f), iv.get(f, 0.0) > suspicious_iv))
    counts = {"features": len(feats), "after_hygiene": len(kept), "after_iv": len(after_iv), "after_cluster": len(distinct), "after_importance": len(selected)}
    return SelectionResult(report, selected, counts)


def _ct(spark: SparkSession, tables_dir: str, windows: Windows) -> CleanedTrain:
    return cleaned_train(tables.curated(spark, tables_dir, months=windows.train), windows)


def hygiene_filter(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    ctr = _ct(spark, tables_dir, windows)
    h = hygiene(ctr.ct, ctr.numeric, ctr.categorical)
    return spark.createDataFrame([(f, r) for f, r in h.items()], "feature string, reason string")


def iv_filter(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, min_iv: float = 0.02, suspicious_iv: float = 0.5) -> DataFrame:
    ctr = _ct(spark, tables_dir, windows)
    stats = feature_stats(ctr.ct, ctr.numeric, ctr.categorical, probs=DECILES)
    h = hygiene(ctr.ct, ctr.numeric, ctr.categorical, stats=stats)
    kept = [f for f in ctr.numeric + ctr.categorical if h[f] is None]
    ivt = iv_table_of(ctr.ct, [f for f in ctr.numeric if f in kept], [f for f in ctr.categorical if f in kept], DEFAULT_SPEC.target, stats=stats)
    return ivt.select("feature", "iv", (F.col("iv") >= min_iv).alias("kept"), (F.col("iv") > suspicious_iv).alias("suspicious"))


def cluster_prune(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, threshold: float = 0.90) -> DataFrame:
    ctr = _ct(spark, tables_dir, windows)
    stats = feature_stats(ctr.ct, ctr.numeric, ctr.categorical, probs=DECILES)
    h = hygiene(ctr.ct, ctr.numeric, ctr.categorical, stats=stats)
    kept = [f for f in ctr.numeric + ctr.categorical if h[f] is None]
    ivt = iv_table_of(ctr.ct, [f for f in ctr.numeric if f in kept], [f for f in ctr.categorical if f in kept], DEFAULT_SPEC.target, stats=stats)
    iv = {r["feature"]: float(r["iv"]) for r in ivt.collect()}
    num = [f for f in ctr.numeric if f in kept and iv.get(f, 0.0) >= 0.02]
    rows = cluster_prune_features(ctr.ct, num, iv, threshold, all(stats[f]["n_null"] == 0 for f in num))
    return spark.createDataFrame(rows, "feature string, cluster int, kept boolean")


def corr_prune_pairs(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, threshold: float = 0.85) -> DataFrame:
    """Every numeric pair with |corr| > threshold and which member is dropped."""
    ctr = _ct(spark, tables_dir, windows)
    num = ctr.numeric
    corr = correlation_matrix(ctr.ct, num)
    y = F.col(DEFAULT_SPEC.target).cast("double")
    row = ctr.ct.agg(*[pearson(F.col(c), y).alias(c) for c in num]).first()
    ty = {c: (0.0 if row[c] is None or np.isnan(row[c]) else abs(row[c])) for c in num}
    out = []
    for i, a in enumerate(num):
        for j in range(i + 1, len(num)):
            b = num[j]
            if corr[i, j] > threshold:
                drop, keep = (a, b) if ty[a] < ty[b] else (b, a)
                out.append((a, b, float(corr[i, j]), drop, keep))
    return spark.createDataFrame(out, "col_a string, col_b string, abs_corr double, dropped string, kept string")


def select_features(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, report_path: str | None = None) -> DataFrame:
    """Per CT feature: the gate that dropped it (or NULL when selected), IV and leakage flag.
    The funnel counts after each gate are written to ``report_path``."""
    ctr = _ct(spark, tables_dir, windows)
    res = select(ctr)
    counts = spark.createDataFrame(list(res.counts.items()), "stage string, n_features int")
    counts.coalesce(1).write.mode("overwrite").parquet(report_path or scratch_path(spark, "selection-report"))
    return spark.createDataFrame(res.report, "feature string, dropped_by string, iv double, suspicious boolean")


def selection_funnel(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Feature counts after each gate and how many each gate removed."""
    res = select(_ct(spark, tables_dir, windows))
    order = ["features", "after_hygiene", "after_iv", "after_cluster", "after_importance"]
    rows, prev = [], None
    for i, stage in enumerate(order):
        n = res.counts[stage]
        rows.append((i + 1, stage, n, 0 if prev is None else prev - n))
        prev = n
    return spark.createDataFrame(rows, "step int, stage string, n_features int, removed int")


def gram_vif(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """VIF from the uncentred Gram matrix X'X of complete rows: G_ii (G^-1)_ii."""
    cols = list(cols)
    k = len(cols)
    if k == 0:
        return {}
    g = gram_matrix(df, cols)
    # a unit diagonal leaves VIF as it is and keeps columns of very different size comparable
    size = np.sqrt(np.diag(g))
    if not size.all():
        return {c: None for c in cols}
    scaled = g / np.outer(size, size)
    if np.linalg.matrix_rank(scaled, hermitian=True) < k:
        return {c: None for c in cols}
    inflation = np.diag(np.linalg.inv(scaled))
    return {c: float(v) for c, v in zip(cols, inflation, strict=True)}


def null_importance(spark: SparkSession, tables_dir: str, top_k: int = 200, n_runs: int = 1, seed: int = 42, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Importance under the real target minus importance under shuffled targets for the features
    that survive the first three gates; the best ``top_k`` are kept."""
    ctr = _ct(spark, tables_dir, windows)
    scores = survivor_importance(ctr, select(ctr, top_k=None).selected, DEFAULT_SPEC.target, n_runs, seed)
    rows = [(*score, place < top_k) for place, score in enumerate(scores)]
    return spark.createDataFrame(rows, "feature string, importance double, null_importance double, score double, kept boolean")


def vif_table(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    ctr = _ct(spark, tables_dir, windows)
    res = select(ctr)
    kept_num = [f for f in res.selected if f in ctr.numeric]
    v = gram_vif(ctr.ct, kept_num)
    return spark.createDataFrame([(f, v[f]) for f in kept_num], "feature string, vif double")
