"""Exact quantiles per group without sending a large group to one task.

Quantiles follow linear interpolation between order statistics at position
``p (n - 1)`` (0-based), the definition used for every cut point and bound.

Groups of at most ``small_group`` values use Spark's exact ``percentile``
aggregate, whose buffer is bounded by the group size. Larger groups use two
bounded passes: a mergeable approximate sketch (``percentile_approx``) gives,
for every requested probability, a bracket of values that must contain the
needed order statistics; one pass counts the values below each bracket and
keeps only the distinct values inside it, whose ranks are then exact. The
bracket holds about ``6 / accuracy`` of the group, so no task sees a whole
group. A bracket that fails its rank check falls back to ``percentile``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECILES = [i / 10 for i in range(11)]


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    probs: Sequence[float],
    value_col: str = "value",
    small_group: int = 2_000_000,
    accuracy: int = 10_000,
    max_size: int | None = None,
) -> DataFrame:
    """(group..., n, q) with ``q`` the quantiles of non-NULL ``value_col`` in the order of ``probs``.

    ``max_size``, when the caller already knows the largest group size, saves
    the job that sorts groups into small and large ones.
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    data = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    exact = F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("q")
    if max_size is not None and max_size <= small_group:
        return data.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), exact)
    sizes = data.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    big_keys = sizes.where(F.col("n") > small_group)
    big = big_keys.collect()
    if not big:
        return data.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), exact)
    keys = F.broadcast(big_keys.select(*group_cols)) if group_cols else None
    if group_cols:
        small_part = data.join(keys, group_cols, "left_anti").groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), exact)
        big_data = data.join(keys, group_cols, "left_semi")
    else:
        small_part = None
        big_data = data
    big_part = _bracketed(big_data, group_cols, probs, accuracy)
    return big_part if small_part is None else small_part.unionByName(big_part)


def _bracketed(data: DataFrame, group_cols: list[str], probs: list[float], accuracy: int) -> DataFrame:
    spark = data.sparkSession
    m = len(probs)
    delta = 3.0 / accuracy
    lo_p = [max(p - delta, 0.0) for p in probs]
    hi_p = [min(p + delta, 1.0) for p in probs]
    sk = data.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("mn"),
        F.max("_v").alias("mx"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in lo_p]), accuracy).alias("lo"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in hi_p]), accuracy).alias("hi"),
    ).collect()
    brackets = []
    for r in sk:
        lo = [r["mn"] if lo_p[i] <= 0.0 else r["lo"][i] for i in range(m)]
        hi = [r["mx"] if hi_p[i] >= 1.0 else r["hi"][i] for i in range(m)]
        brackets.append(tuple(r[c] for c in group_cols) + (int(r["n"]), lo, hi))
    gschema = [data.schema[c] for c in group_cols]
    bschema = T.StructType(
        gschema
        + [
            T.StructField("_n", T.LongType()),
            T.StructField("_lo", T.ArrayType(T.DoubleType())),
            T.StructField("_hi", T.ArrayType(T.DoubleType())),
        ]
    )
    bdf = spark.createDataFrame(brackets, bschema)
    joined = data.crossJoin(F.broadcast(bdf)) if not group_cols else data.join(F.broadcast(bdf), group_cols)
    v = F.col("_v")
    below_hist = (
        joined.withColumn("_nb", F.size(F.filter("_lo", lambda x: x <= v)))
        .groupBy(*group_cols, "_nb")
        .agg(F.count(F.lit(1)).alias("c"))
        .collect()
    )
    inside = joined.select(
        *group_cols,
        "_v",
        F.explode(
            F.filter(
                F.sequence(F.lit(0), F.lit(m - 1)),
                lambda i: (F.element_at("_lo", i + 1) <= v) & (v <= F.element_at("_hi", i + 1)),
            )
        ).alias("_i"),
    )
    w = Window.partitionBy(*group_cols, "_i").orderBy("_v")
    ranked = (
        inside.groupBy(*group_cols, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("_cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    # targets: per (group, i) the in-bracket ranks of order statistics k and k+1
    hist: dict[tuple, dict[int, int]] = {}
    for r in below_hist:
        hist.setdefault(tuple(r[c] for c in group_cols), {})[int(r["_nb"])] = int(r["c"])
    targets = []
    meta = {}
    for b in brackets:
        g, n = b[: len(group_cols)], b[len(group_cols)]
        h = hist.get(tuple(g), {})
        for i, p in enumerate(probs):
            pos = p * (n - 1)
            k = int(math.floor(pos))
            k1 = min(k + 1, n - 1)
            below = sum(c for nb, c in h.items() if nb <= i)
            meta[(tuple(g), i)] = (pos - k, below, k, k1)
            targets.append(tuple(g) + (i, k - below, k1 - below))
    tschema = T.StructType(gschema + [T.StructField("_i", T.IntegerType()), T.StructField("_r0", T.LongType()), T.StructField("_r1", T.LongType())])
    tdf = spark.createDataFrame(targets, tschema)
    found = (
        ranked.join(F.broadcast(tdf), [*group_cols, "_i"])
        .select(
            *group_cols,
            "_i",
            F.when((F.col("_cum") - F.col("c") <= F.col("_r0")) & (F.col("_r0") < F.col("_cum")), F.col("_v")).alias("v0"),
            F.when((F.col("_cum") - F.col("c") <= F.col("_r1")) & (F.col("_r1") < F.col("_cum")), F.col("_v")).alias("v1"),
        )
        .groupBy(*group_cols, "_i")
        .agg(F.max("v0").alias("v0"), F.max("v1").alias("v1"))
        .collect()
    )
    vals = {(tuple(r[c] for c in group_cols), int(r["_i"])): (r["v0"], r["v1"]) for r in found}
    rows, failed = [], []
    for b in brackets:
        g, n = tuple(b[: len(group_cols)]), b[len(group_cols)]
        qs = []
        for i in range(m):
            v0, v1 = vals.get((g, i), (None, None))
            frac = meta[(g, i)][0]
            if v0 is None or v1 is None:
                failed.append(g)
                break
            qs.append(v0 + frac * (v1 - v0))
        else:
            rows.append(g + (n, qs))
    out_schema = T.StructType(gschema + [T.StructField("n", T.LongType()), T.StructField("q", T.ArrayType(T.DoubleType()))])
    result = spark.createDataFrame(rows, out_schema)
    if failed:
        fdf = spark.createDataFrame([f for f in failed], T.StructType(gschema)) if group_cols else None
        sub = data.join(F.broadcast(fdf), group_cols, "left_semi") if group_cols else data
        fixed = sub.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("n"), F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("q")
        )
        result = result.unionByName(fixed)
    return result


def weighted_quantiles(vc: DataFrame, group_cols: Sequence[str], probs: Sequence[float], value_col: str = "num", count_col: str = "c") -> DataFrame:
    """Exact quantiles from a (group, value, count) table of distinct values.

    Uses ``percentile`` with a frequency column, so each group's buffer holds
    its distinct values only; meant for groups whose distinct count is bounded
    (the caller routes very large groups to :func:`exact_quantiles`).
    """
    data = vc.where(F.col(value_col).isNotNull())
    return data.groupBy(*group_cols).agg(
        F.sum(count_col).alias("n"),
        F.percentile(F.col(value_col), F.array(*[F.lit(float(p)) for p in probs]), F.col(count_col)).alias("q"),
    )
