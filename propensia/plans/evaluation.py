"""Out-of-time evaluation of a deployed model from its score log.

The scored set S joins the distinct score records of one model version in the
evaluation months (scores neither NULL nor NaN) to the labelled curated panel
on (customer, month). Every report below is built from S with the exact
ranking operators; no row is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.functions.columns import month_key, month_start
from propensia.operators.quantiles import DECILES, exact_quantiles
from propensia.operators.ranking import (
    decile_of_position,
    metrics_from_curve,
    positions,
    ranking_metrics,
    score_curve,
)
from propensia.operators.binning import bin_index, equal_width_edges
from propensia.plans import tables
from propensia.plans.panel import DEFAULT_SPEC, in_months, labelled

OOT_MONTHS = ("2025-11", "2025-12")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Usable score records with re-deliveries removed (copies share ``score_id`` and are equal in every column)."""
    return scores.where(F.col("score").isNotNull() & ~F.isnan("score")).dropDuplicates(["score_id"])


def scored_set(
    panel: DataFrame,
    scores: DataFrame,
    version: str | None = "ccp-2.3",
    months: Sequence[str] | None = OOT_MONTHS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """S: (model_version, customer_id, month, score, y, extra...) for labelled panel rows.

    Version and months are filtered before the copies are removed, so they reach the scan.
    """
    if version is not None:
        scores = scores.where(F.col("model_version") == version)
    if months is not None:
        scores, panel = in_months(scores, months), in_months(panel, months)
    s = distinct_scores(scores).select(
        "model_version", "customer_id", month_start("snapshot_month").alias("_m"), "score", "scored_at", "score_id"
    )
    p = labelled(panel).select(
        DEFAULT_SPEC.group, month_start(DEFAULT_SPEC.date).alias("_m"), F.col(DEFAULT_SPEC.target).alias("y"), *extra
    )
    return s.join(p, ["customer_id", "_m"]).withColumn("month", month_key("_m")).drop("_m")


def _scored(spark: SparkSession, tables_dir: str, version: str, months: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return scored_set(tables.panel(spark, tables_dir, months=months), tables.score_log(spark, tables_dir), version, months, extra)


def oot_metrics(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """ROC AUC, average precision, KS, Gini and P/R/F1 at the F1-optimal threshold."""
    m = ranking_metrics(_scored(spark, tables_dir, version, months))
    return m.select(
        F.lit(version).alias("model_version"), "roc_auc", "pr_auc", "ks", "gini", "threshold", "precision", "recall", "f1"
    )


def roc_curve_points(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    c = score_curve(_scored(spark, tables_dir, version, months))
    return c.select(
        F.col("score").alias("threshold"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
    )


def pr_curve(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    c = score_curve(_scored(spark, tables_dir, version, months))
    p, r = F.col("precision"), F.col("recall")
    return c.select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") + F.col("cum_neg")).cast("long").alias("flagged"),
        p.alias("precision"),
        r.alias("recall"),
        F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)).alias("f1"),
    )


def ks_curve(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    c = score_curve(_scored(spark, tables_dir, version, months))
    cum_pos = F.try_divide(F.col("P") - (F.col("cum_pos") - F.col("pos")), F.col("P"))
    cum_neg = F.try_divide(F.col("N") - (F.col("cum_neg") - F.col("neg")), F.col("N"))
    return c.select(
        F.col("score").alias("threshold"), cum_pos.alias("cum_pos"), cum_neg.alias("cum_neg"), (cum_neg - cum_pos).alias("gap")
    )


def threshold_table(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """F1-optimal threshold, lowest threshold with precision >= 0.5, highest with recall >= 0.8."""
    c = score_curve(_scored(spark, tables_dir, version, months))
    m = metrics_from_curve(c)
    extra = c.agg(
        F.min(F.when(F.col("precision") >= 0.5, F.col("score"))).alias("precision_50"),
        F.max(F.when(F.col("recall") >= 0.8, F.col("score"))).alias("recall_80"),
    )
    return m.crossJoin(extra).select(F.col("threshold").alias("f1_optimal"), "precision_50", "recall_80")


def _ranked_desc(s: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Rows of S with ``_pos`` in score-descending order (tie: customer, month) and group size ``_n``."""
    groups = list(groups)
    r = positions(s, [F.col("score").desc(), F.col("customer_id").asc(), F.col("month").asc()], groups)
    n = s.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    return r.join(F.broadcast(n), groups) if groups else r.crossJoin(F.broadcast(n))


def _decile_counts(s: DataFrame) -> DataFrame:
    """(decile 1..10, n, positives) with empty deciles kept."""
    r = _ranked_desc(s)
    d = r.withColumn("decile", decile_of_position(F.col("_pos"), F.col("_n"))).groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("positives")
    )
    all_d = s.sparkSession.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    return all_d.join(d, "decile", "left").select(
        "decile", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives")
    )


def lift_from_deciles(d: DataFrame) -> DataFrame:
    """Lift table from per-decile counts (10 rows; the window below holds ten rows)."""
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy()
    tot_n = F.sum("n").over(wall)
    tot_p = F.sum("positives").over(wall)
    base = F.when(tot_p > 0, tot_p / tot_n).otherwise(F.lit(1e-9))
    rate = F.when(F.col("n") > 0, F.col("positives") / F.col("n")).otherwise(F.lit(0.0))
    return d.select(
        "decile",
        "n",
        "positives",
        F.round(rate, 4).alias("rate"),
        F.round(rate / base, 3).alias("lift"),
        F.round(F.sum("positives").over(w) / F.greatest(tot_p, F.lit(1)), 4).alias("cum_capture"),
    )


def lift_table(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    return lift_from_deciles(_decile_counts(_scored(spark, tables_dir, version, months)))


def gains_curve(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    d = _decile_counts(_scored(spark, tables_dir, version, months))
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy()
    n_all = F.sum("n").over(wall)
    p_all = F.sum("positives").over(wall)
    cum_n = F.sum("n").over(w)
    cum_p = F.sum("positives").over(w)
    return d.select(
        "decile",
        F.try_divide(cum_n, n_all).alias("cum_population"),
        cum_p.cast("long").alias("cum_positives"),
        (cum_p / F.greatest(p_all, F.lit(1))).alias("cum_gain"),
    )


def rank_breaks(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """Reversals of the rounded decile rate from the top decile down; warn at two or more."""
    lt = lift_table(spark, tables_dir, version, months)
    rates = F.array_sort(F.collect_list(F.struct("decile", "rate")))
    return lt.agg(rates.alias("_r")).select(
        F.transform("_r", lambda x: x["rate"]).alias("rates")
    ).select(
        "rates",
        F.size(
            F.filter(F.sequence(F.lit(1), F.lit(9)), lambda i: F.element_at("rates", i) < F.element_at("rates", i + 1) - F.lit(1e-9))
        ).alias("reversals"),
    ).withColumn("warn", F.col("reversals") >= 2)


def lift_table_qcut(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """Rank-based decile table: rank r ascending, bucket ceil(10 (r-1)/(n-1)), decile 1 = top."""
    s = _scored(spark, tables_dir, version, months)
    r = positions(s, [F.col("score").asc(), F.col("customer_id").asc(), F.col("month").asc()])
    n = s.agg(F.count(F.lit(1)).alias("_n"))
    r = r.crossJoin(F.broadcast(n))
    rank = F.col("_pos") + 1
    b = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(F.ceil(F.lit(10) * (rank - 1) / (F.col("_n") - 1)), F.lit(1))
    )
    d = r.withColumn("decile", (F.lit(11) - b).cast("int")).groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("positives"), F.avg("score").alias("avg_score")
    )
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy()
    overall = F.try_divide(F.sum("positives").over(wall), F.sum("n").over(wall))
    resp = F.col("positives") / F.col("n")
    cum_p = F.sum("positives").over(w)
    return d.select(
        "decile",
        F.col("n").cast("long").alias("n"),
        F.col("positives").cast("long").alias("positives"),
        F.round("avg_score", 4).alias("avg_score"),
        F.round(resp, 4).alias("response_rate"),
        F.round(resp / F.greatest(overall, F.lit(1e-9)), 4).alias("lift"),
        cum_p.cast("long").alias("cum_positives"),
        F.round(F.try_divide(cum_p, F.sum("positives").over(wall)), 4).alias("cum_capture_rate"),
    ).orderBy("decile")


def calibration_table(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """Mean score vs event rate per score decile bin (equal-width fallback)."""
    s = _scored(spark, tables_dir, version, months)
    q = exact_quantiles(s, [], DECILES, value_col="score").collect()
    if not q or q[0]["q"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint, mean_score double, event_rate double")
    edges = sorted(set(float(x) for x in q[0]["q"]))
    if len(edges) - 1 < 2:
        st = s.agg(F.min("score").alias("mn"), F.max("score").alias("mx"), F.count_distinct("score").alias("nd")).collect()[0]
        k = min(5, int(st["nd"]))
        edges = equal_width_edges(float(st["mn"]), float(st["mx"]), k) if st["mx"] > st["mn"] else [st["mn"], st["mx"]]
    e = F.array(*[F.lit(x) for x in edges])
    b = s.withColumn("_b", bin_index(F.col("score"), e)).groupBy("_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg((F.col("y") == 1).cast("double")).alias("event_rate")
    )
    return b.select(
        F.row_number().over(Window.orderBy("_b")).cast("int").alias("bin"),
        F.element_at(e, F.col("_b")).alias("lo"),
        F.element_at(e, F.col("_b") + 1).alias("hi"),
        F.col("n").cast("long").alias("n"),
        "mean_score",
        "event_rate",
    )


def calibration_by_month(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    """Mean score vs event rate per decile bin of each month's own scores; a month of equal scores is one bin."""
    s = _scored(spark, tables_dir, version, months)
    # one row of at most 11 edges a month
    edges = exact_quantiles(s, ["month"], DECILES, value_col="score").select("month", F.array_distinct("q").alias("e"))
    binned = s.join(F.broadcast(edges), "month").withColumn("b", bin_index(F.col("score"), F.col("e")))
    bins = binned.groupBy("month", "e", "b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg((F.col("y") == 1).cast("double")).alias("event_rate")
    )
    number = F.row_number().over(Window.partitionBy("month").orderBy("b"))
    lo, hi = F.element_at("e", F.col("b")), F.try_element_at("e", F.col("b") + 1)
    return bins.select("month", number.alias("bin"), lo.alias("lo"), F.coalesce(hi, lo).alias("hi"), "n", "mean_score", "event_rate")


def _f1_threshold(s: DataFrame) -> DataFrame:
    return metrics_from_curve(score_curve(s)).select(F.col("threshold").alias("t"))


def confusion_matrix(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    s = _scored(spark, tables_dir, version, months)
    t = _f1_threshold(s)
    pred = s.crossJoin(F.broadcast(t)).select(
        F.col("y").cast("int").alias("actual"), F.when(F.col("score") >= F.col("t"), 1).otherwise(0).alias("predicted")
    )
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("c"))
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    full = cells.join(counts, ["actual", "predicted"], "left").withColumn("count", F.coalesce("c", F.lit(0)).cast("long"))
    wall = Window.partitionBy()
    acc = F.try_divide(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).over(wall), F.sum("count").over(wall))
    return full.select("actual", "predicted", "count", acc.alias("accuracy"))


def predictions_table(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    s = _scored(spark, tables_dir, version, months)
    t = _f1_threshold(s)
    return s.crossJoin(F.broadcast(t)).select(
        "customer_id",
        "month",
        F.col("y").cast("int").alias("y"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("label_default"),
        F.col("t").alias("threshold"),
        F.when(F.col("score") >= F.col("t"), 1).otherwise(0).alias("label_tuned"),
    )


def segment_key(c) -> F.Column:
    """Segment with blanks (including no-break spaces) trimmed and upper-cased; NULL -> UNKNOWN."""
    cleaned = F.upper(F.regexp_replace(c, r"^[\s\u00A0]+|[\s\u00A0]+$", ""))
    return F.coalesce(cleaned, F.lit("UNKNOWN"))


def metrics_by_segment(spark: SparkSession, tables_dir: str, version: str = "ccp-2.3", months: Sequence[str] = OOT_MONTHS) -> DataFrame:
    s = _scored(spark, tables_dir, version, months, extra=["segment"]).withColumn("seg", segment_key(F.col("segment")))
    m = ranking_metrics(s, groups=["seg"])
    extra = s.groupBy("seg").agg(F.avg("score").alias("mean_score"))
    return m.join(extra, "seg").select(
        F.col("seg").alias("segment"), "n", "positives", "mean_score", (F.col("positives") / F.col("n")).alias("pos_rate"), "roc_auc"
    )
