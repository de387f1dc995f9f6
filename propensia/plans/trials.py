"""Reports over the trial log of past parameter searches: leaderboard,
duplicate collapsing, best per algorithm, per-round search log and rule-based
run findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.plans import tables

OOT_KEYS = ("roc_auc", "pr_auc", "ks", "gini", "precision", "recall", "f1")

# primary metric name -> key of the out-of-time metrics map
PRIMARY_KEY = {"PR_AUC": "pr_auc", "ROC_AUC": "roc_auc", "KS": "ks", "F1": "f1", "Recall": "recall", "Precision": "precision"}


def primary_key(col: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, key in reversed(list(PRIMARY_KEY.items())):
        expr = F.when(col == name, F.lit(key)).otherwise(expr)
    return expr


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Trials with double-logged copies removed; copies share (run, round, trial)."""
    return trials.dropDuplicates(["run_id", "round", "trial_id"]).withColumn(
        "primary_value", F.try_element_at("oot_metrics", primary_key(F.col("primary_metric")))
    )


def ranked_trials(t: DataFrame) -> DataFrame:
    w = Window.partitionBy("run_id").orderBy(F.col("primary_value").desc_nulls_last(), "round", "trial_id")
    return t.withColumn("rank", F.row_number().over(w).cast("int"))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ranked_trials(distinct_trials(tables.trial_log(spark, tables_dir)))
    return t.select(
        "run_id",
        "rank",
        "round",
        "trial_id",
        "algorithm",
        "primary_metric",
        F.round("cv_score", 5).alias("cv_score"),
        *[F.round(F.try_element_at("oot_metrics", F.lit(k)), 5).alias(f"oot_{k}") for k in OOT_KEYS],
    )


def leaderboard_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = distinct_trials(tables.trial_log(spark, tables_dir))
    best = F.min_by(
        F.struct("round", "trial_id", "primary_value"),
        F.struct(F.col("primary_value").isNull(), -F.coalesce(F.col("primary_value"), F.lit(0.0)), F.col("round"), F.col("trial_id")),
    )
    g = t.groupBy("run_id", "algorithm", "cv_score").agg(best.alias("b"), F.count(F.lit(1)).alias("n_dupes"))
    return g.select("run_id", "algorithm", "cv_score", "b.round", "b.trial_id", F.col("b.primary_value").alias("primary_value"), "n_dupes")


def best_per_algorithm(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = distinct_trials(tables.trial_log(spark, tables_dir))
    return t.groupBy("run_id", "algorithm").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("cv_score").isNull()).alias("failed"),
        F.max("primary_value").alias("best_primary"),
        F.max("cv_score").alias("best_cv"),
    )


def search_log(spark: SparkSession, tables_dir: str, min_improve: float = 0.005) -> DataFrame:
    t = distinct_trials(tables.trial_log(spark, tables_dir))
    per = t.groupBy("run_id", "round").agg(
        F.count(F.lit(1)).alias("trials"),
        F.max("primary_value").alias("best"),
        F.min_by("algorithm", F.struct(F.col("primary_value").isNull(), -F.col("primary_value"), F.col("trial_id"))).alias("_alg"),
        F.max(F.col("primary_value").isNotNull()).alias("_any"),
    )
    w = Window.partitionBy("run_id").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("best").over(w)
    first = F.row_number().over(Window.partitionBy("run_id").orderBy("round")) == 1
    imp = F.when(first | F.col("best").isNull() | prev.isNull(), F.lit(None)).otherwise(F.col("best") - prev)
    out = per.withColumn("improvement", imp)
    return out.select(
        "run_id",
        "round",
        "trials",
        "best",
        "improvement",
        F.coalesce(F.col("improvement") >= min_improve, F.lit(False)).alias("continue"),
        F.when(F.col("_any"), F.col("_alg")).alias("best_algorithm"),
    )


def run_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules on each run's best trial; verdict RED / AMBER / GREEN per run."""
    t = ranked_trials(distinct_trials(tables.trial_log(spark, tables_dir))).where(F.col("rank") == 1)
    m = F.col("oot_metrics")
    key = primary_key(F.col("primary_metric"))
    pv = F.try_element_at(m, key)
    has_key = F.coalesce(F.array_contains(F.map_keys(m), key), F.lit(False))
    empty = m.isNull() | (F.size(m) == 0)
    roc = F.try_element_at(m, F.lit("roc_auc"))
    pr = F.try_element_at(m, F.lit("pr_auc"))

    def z(k: str) -> F.Column:
        return F.coalesce(F.try_element_at(m, F.lit(k)), F.lit(0.0))

    rules = [
        ("no_oot_metrics", "FAIL", empty),
        ("primary_metric_missing", "WARN", ~empty & ~has_key),
        ("primary_metric_zero", "FAIL", ~empty & has_key & ((pv == 0) | F.isnan(pv))),
        ("auc_below_random", "FAIL", ~empty & (roc < 0.5)),
        ("auc_too_perfect", "WARN", ~empty & ((roc >= 0.999) | (pr >= 0.999))),
        ("prf_all_zero", "WARN", ~empty & (z("precision") == 0) & (z("recall") == 0) & (z("f1") == 0)),
    ]
    fired = F.filter(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(lv).alias("level"), F.coalesce(c, F.lit(False)).alias("hit")) for r, lv, c in rules]),
        lambda x: x["hit"],
    )
    ok = F.array(F.struct(F.lit("all_clear").alias("rule"), F.lit("OK").alias("level"), F.lit(True).alias("hit")))
    rows = t.select("run_id", F.explode(F.when(F.size(fired) > 0, fired).otherwise(ok)).alias("f")).select("run_id", "f.rule", "f.level")
    w = Window.partitionBy("run_id")
    verdict = (
        F.when(F.max((F.col("level") == "FAIL").cast("int")).over(w) == 1, "RED")
        .when(F.max((F.col("level") == "WARN").cast("int")).over(w) == 1, "AMBER")
        .otherwise("GREEN")
    )
    return rows.withColumn("verdict", verdict)
