"""Monitoring of deployed scores: monthly quality and stability, score PSI
between development and out-of-time months, and champion / challenger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.functions.columns import month_key, month_start, psi_band
from propensia.operators.psi import psi_long
from propensia.operators.ranking import ranking_metrics
from propensia.plans import tables
from propensia.plans.evaluation import OOT_MONTHS, distinct_scores, scored_set
from propensia.plans.panel import DEFAULT_SPEC, labelled
from propensia.session import scratch_path

TRAIN_MONTHS = tuple(f"2025-{m:02d}" for m in range(1, 11))


def _score_long(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*extra, F.lit("score").alias("feature"), F.col("score").alias("num"), F.lit(None).cast("string").alias("txt"))


def score_psi(
    spark: SparkSession,
    tables_dir: str,
    version: str = "ccp-2.3",
    expected_months: Sequence[str] = TRAIN_MONTHS,
    actual_months: Sequence[str] = OOT_MONTHS,
) -> DataFrame:
    """PSI of the version's scores, development months vs out-of-time months, with a band."""
    s = distinct_scores(tables.score_log(spark, tables_dir)).where(F.col("model_version") == version)
    m = month_key("snapshot_month")
    e = _score_long(s.where(m.isin(list(expected_months))))
    a = _score_long(s.where(m.isin(list(actual_months))))
    psi = psi_long(e, a, {"score": "numeric"}, force_numeric=True)
    one = spark.createDataFrame([(version,)], "model_version string")
    found = psi.select(F.lit(version).alias("model_version"), "psi")
    return one.join(found, "model_version", "left").select("model_version", "psi", psi_band(F.col("psi")).alias("band"))


def monitor_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (model version, month) with known outcomes: volume, positive rate, AUC, KS and PSI
    against the version's earliest month (both sides floored at 0.0001).

    The table is written to ``out_dir`` (default: a fresh folder under the
    checkpoint location) partitioned by month, and read back."""
    s = scored_set(tables.panel(spark, tables_dir), tables.score_log(spark, tables_dir), version=None, months=None)
    m = ranking_metrics(s, groups=["model_version", "month"])
    first = s.groupBy("model_version").agg(F.min("month").alias("first_month"))
    sf = s.join(F.broadcast(first), "model_version")
    e = _score_long(sf.where(F.col("month") == F.col("first_month")), ["model_version"])
    a = _score_long(sf, ["model_version", "month"])
    psi = psi_long(e, a, {"score": "numeric"}, base=["model_version"], groups=["month"], force_numeric=True, floor_actual=True)
    out = m.join(psi.drop("feature"), ["model_version", "month"], "left").join(F.broadcast(first), "model_version")
    table = out.select(
        "model_version",
        "month",
        "n",
        "positives",
        (F.col("positives") / F.col("n")).alias("pos_rate"),
        "roc_auc",
        "ks",
        F.when(F.col("month") == F.col("first_month"), F.lit(0.0)).otherwise(F.col("psi")).alias("psi"),
    )
    path = (out_dir or scratch_path(spark, "monitoring")).rstrip("/")
    table.write.mode("overwrite").partitionBy("month").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def champion_challenger(
    spark: SparkSession, tables_dir: str, champion: str = "ccp-2.3", challenger: str = "ccp-2.4"
) -> DataFrame:
    """Both versions on the (customer, month) pairs they both scored, with mean |score difference|."""
    s = distinct_scores(tables.score_log(spark, tables_dir)).where(F.col("model_version").isin(champion, challenger))
    s = s.withColumn("_m", month_start("snapshot_month"))
    w = Window.partitionBy("model_version", "customer_id", "_m").orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    one = s.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("model_version", "customer_id", "_m", "score")
    a = one.where(F.col("model_version") == champion).select("customer_id", "_m", F.col("score").alias("s_a"))
    b = one.where(F.col("model_version") == challenger).select("customer_id", "_m", F.col("score").alias("s_b"))
    p = labelled(tables.panel(spark, tables_dir)).select(
        DEFAULT_SPEC.group, month_start(DEFAULT_SPEC.date).alias("_m"), F.col(DEFAULT_SPEC.target).alias("y")
    )
    pairs = a.join(b, ["customer_id", "_m"]).join(p, ["customer_id", "_m"])
    long = pairs.select(
        "customer_id", "y", "s_a", "s_b",
        F.inline(F.array(F.struct(F.lit(champion).alias("model_version"), F.col("s_a").alias("score")),
                         F.struct(F.lit(challenger).alias("model_version"), F.col("s_b").alias("score")))),
    )
    m = ranking_metrics(long, groups=["model_version"])
    diff = pairs.agg(F.avg(F.abs(F.col("s_a") - F.col("s_b"))).alias("mean_abs_diff"))
    return m.crossJoin(diff).select("model_version", "n", "roc_auc", "pr_auc", "ks", "mean_abs_diff")


def segment_score_psi(
    spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", expected_months: Sequence[str] = TRAIN_MONTHS
) -> DataFrame:
    """Monthly score drift per customer segment.

    Scores of one model version are joined to the curated panel for the
    customer's segment (trimmed, upper-cased, NULL as UNKNOWN); each month's
    scores of a segment are compared with that segment's scores over the
    development months (decile PSI, an empty actual bin giving +Infinity).
    """
    from propensia.plans.evaluation import segment_key

    s = distinct_scores(tables.score_log(spark, tables_dir)).where(F.col("model_version") == version)
    s = s.select("customer_id", month_start("snapshot_month").alias("_m"), "score")
    p = tables.panel(spark, tables_dir).select(DEFAULT_SPEC.group, month_start(DEFAULT_SPEC.date).alias("_m"), "segment")
    j = s.join(p, ["customer_id", "_m"]).select(segment_key(F.col("segment")).alias("segment"), month_key("_m").alias("month"), "score")
    e = _score_long(j.where(F.col("month").isin(list(expected_months))), ["segment"])
    a = _score_long(j, ["segment", "month"])
    psi = psi_long(e, a, {"score": "numeric"}, base=["segment"], groups=["month"], force_numeric=True)
    n = j.groupBy("segment", "month").agg(F.count(F.lit(1)).alias("n"))
    return n.join(psi.drop("feature"), ["segment", "month"], "left").select(
        "segment", "month", "n", "psi", psi_band(F.col("psi")).alias("band")
    )
