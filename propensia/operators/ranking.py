"""Exact ranking metrics of a score against a 0/1 outcome, per report group.

All metrics come from one distinct-score table: per (group, score) the
positive and negative counts, then running sums from the highest score down
computed by :func:`ordered_prefix` (no single-task window). From it:

* ROC AUC with ties counted half, Gini = 2 AUC - 1;
* average precision = sum over thresholds descending of recall gain x precision;
* KS = max |F_pos(t) - F_neg(t)| with F the share scoring <= t (ties move together);
* precision / recall / F1 at every threshold ``score >= t`` and the F1-optimal
  threshold (2PR/(P+R+1e-9), tie: lowest t).

Row-position reports (deciles by score order) use :func:`ordered_prefix` on the
rows themselves with an id tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.operators.ordering import ordered_prefix


def score_curve(scored: DataFrame, score: str = "score", y: str = "y", groups: Sequence[str] = ()) -> DataFrame:
    """Per (group, distinct score t): pos, neg, cum_pos/cum_neg (score >= t), P, N totals."""
    groups = list(groups)
    d = scored.groupBy(*groups, score).agg(
        F.count_if(F.col(y) == 1).cast("double").alias("pos"), F.count_if(F.col(y) != 1).cast("double").alias("neg")
    )
    c = ordered_prefix(d, groups, [F.col(score).desc()], ["pos", "neg"]).drop("_pos")
    tot = scored.groupBy(*groups).agg(
        F.count_if(F.col(y) == 1).cast("double").alias("P"), F.count_if(F.col(y) != 1).cast("double").alias("N")
    )
    c = c.join(F.broadcast(tot), groups) if groups else c.crossJoin(F.broadcast(tot))
    prec = F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    rec = F.try_divide(F.col("cum_pos"), F.when(F.col("P") > 0, F.col("P")))
    return c.withColumn("precision", prec).withColumn("recall", rec)


def metrics_from_curve(curve: DataFrame, score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., n, positives, roc_auc, pr_auc, ks, gini, threshold, precision, recall, f1).

    Metrics are NULL when the group holds a single class.
    """
    groups = list(groups)
    P, N = F.col("P"), F.col("N")
    above_pos = F.col("cum_pos") - F.col("pos")
    f_pos = F.try_divide(P - above_pos, P)
    f_neg = F.try_divide(N - (F.col("cum_neg") - F.col("neg")), N)
    p = F.coalesce(F.col("precision"), F.lit(0.0))
    r = F.coalesce(F.col("recall"), F.lit(0.0))
    f1e = 2 * p * r / (p + r + F.lit(1e-9))
    agg = curve.groupBy(*groups).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(F.col("neg") * (above_pos + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.try_divide(F.col("pos"), P) * F.col("precision")).alias("_ap"),
        F.max(F.abs(f_pos - f_neg)).alias("_ks"),
        F.max_by(F.struct(F.col(score).alias("t"), p.alias("p"), r.alias("r")), F.struct(f1e, -F.col(score))).alias("_best"),
    )
    one_class = (F.col("P") == 0) | (F.col("N") == 0)
    auc = F.when(~one_class, F.try_divide(F.col("_auc_num"), F.col("P") * F.col("N")))
    bp, br = F.col("_best.p"), F.col("_best.r")
    f1 = F.when(bp + br > 0, 2 * bp * br / (bp + br)).otherwise(F.lit(0.0))
    return agg.select(
        *groups,
        (F.col("P") + F.col("N")).cast("long").alias("n"),
        F.col("P").cast("long").alias("positives"),
        auc.alias("roc_auc"),
        F.when(~one_class, F.col("_ap")).alias("pr_auc"),
        F.when(~one_class, F.col("_ks")).alias("ks"),
        F.when(~one_class, 2 * auc - 1).alias("gini"),
        F.when(~one_class, F.col("_best.t")).alias("threshold"),
        F.when(~one_class, bp).alias("precision"),
        F.when(~one_class, br).alias("recall"),
        F.when(~one_class, f1).alias("f1"),
    )


def ranking_metrics(scored: DataFrame, score: str = "score", y: str = "y", groups: Sequence[str] = ()) -> DataFrame:
    return metrics_from_curve(score_curve(scored, score, y, groups), score, groups)


def positions(scored: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``_pos`` (0-based) in the given total order within each group."""
    return ordered_prefix(scored, list(groups), list(order))


def decile_of_position(pos: Column, n: Column) -> Column:
    """Decile d of 0-based position i: rows floor((d-1)n/10) .. floor(dn/10)-1."""
    return (F.floor((F.lit(10) * (pos + 1) + n - 1) / n)).cast("int")
