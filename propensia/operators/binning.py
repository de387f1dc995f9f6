"""Safe binning, information value and weight of evidence, per feature and group.

Bin rule per feature over its non-NULL fitting values: one bin per distinct
value when the feature is categorical or has at most ``max_values`` distinct
values; otherwise decile cut points (exact quantiles, repeats dropped) with
bins ``(e_i, e_i+1]`` and the first bin closed; if fewer than 3 of those bins
hold values, ``min(5, distinct)`` equal-width bins with the low edge lowered by
0.1 % of the range.

All features and groups (for example one fit per month) share one set of jobs:
numbers are binned block by block as arrays, text values are counted in long form.
Fitted cut points are tiny (features x groups x 11 numbers) and are kept on
the driver and broadcast back as a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.operators.columnar import MAX_LEVELS, bin_counts, column_stats
from propensia.operators.longform import long_text
from propensia.operators.ordering import ordered_prefix
from propensia.operators.quantiles import DECILES
from propensia.session import materialize


@dataclass
class BinSpec:
    feature: str
    kind: str  # numeric | categorical
    method: str  # value | quantile | equal_width
    edges: list[float] = field(default_factory=list)
    n_bins: int = 0
    group: tuple = ()


MAX_EDGES = 11


def bin_index(value: Column, edges: Column | Sequence[Column], max_edges: int = MAX_EDGES) -> Column:
    """1-based bin of ``value`` for right-closed bins on ``edges`` (first bin closed).

    Values below the first edge land in bin 1, above the last edge in the last
    bin, which is what opening the outer edges to -inf / +inf means. Written as
    a fixed sum of comparisons against the inner edges (``edges`` holds at
    most ``max_edges`` cut points) so it stays inside whole-stage codegen,
    unlike a lambda over the array.

    The inner edges can also be given as columns of their own, NULL where there
    are fewer. That is much less code per row: with many array lookups the method
    that Spark generates can get too long for the JVM to compile.
    """
    if isinstance(edges, Column):
        n = F.size(edges)
        above = [(n - 1 > F.lit(j)) & (F.try_element_at(edges, F.lit(j + 1)) < value) for j in range(1, max_edges - 1)]
    else:
        above = [edge < value for edge in edges]
    hits = [F.when(a, F.lit(1)).otherwise(F.lit(0)) for a in above]
    total = F.lit(1)
    for h in hits:
        total = total + h
    return total.cast("int")


def _edges_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("feature", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("method", T.StringType()),
            T.StructField("edges", T.ArrayType(T.DoubleType())),
            T.StructField("n_bins", T.IntegerType()),
        ]
    )


def equal_width_edges(mn: float, mx: float, k: int) -> list[float]:
    edges = [float(x) for x in np.linspace(mn, mx, k + 1)]
    edges[0] = edges[0] - 0.001 * (mx - mn)
    return edges


def value_text(num: Column, integral: Column) -> Column:
    """Text of a numeric value as its column type prints it (``3`` for integers, ``3.0`` for doubles)."""
    return F.when(integral, num.cast("long").cast("string")).otherwise(num.cast("string"))


def fit_and_count(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    y: str | None = None,
    by: Sequence[str] = (),
    max_values: int = 10,
    always_quantile: bool = False,
    stats: dict[str, dict] | None = None,
) -> tuple[list[BinSpec], DataFrame]:
    """Fit the safe bin rule and count rows per final bin.

    1. exact stats and deciles per (group, numeric feature), see :func:`column_stats`;
    2. counts per (group, feature, decile bin, equal-width bin) or per value,
       split by label when ``y`` is given. The non-empty bin counts that pick
       between deciles and equal widths, and the counts per chosen bin, both
       come from this one table.

    ``stats`` (see :func:`feature_stats`, with deciles) of exactly these rows save the first step.

    Returns the specs and a frame (by..., feature, bidx, num, txt, good, bad)
    of non-empty bins (good = all rows when there is no label).
    """
    by = list(by)
    spark = df.sparkSession
    if stats is not None and not by and all(stats[f]["probs"] == DECILES for f in numeric if f in stats):
        found = {((), f): stats[f] for f in numeric if f in stats}
    else:
        found = column_stats(df, numeric, by, DECILES, levels=max(max_values, MAX_LEVELS))
    specs: dict[tuple, BinSpec] = {}
    plans, widths = {}, {}
    for (g, f), r in found.items():
        if not r["n"]:
            continue
        if r["nd"] <= max_values and not always_quantile:
            specs[g, f] = BinSpec(f, "numeric", "value", [], int(r["nd"]), g)
            plans[g, f] = r["levels"], None, None
        else:
            edges = sorted(set(r["q"]))
            widths[g, f] = equal_width_edges(r["mn"], r["mx"], min(5, int(r["nd"]))) if r["mx"] > r["mn"] else [r["mn"], r["mx"]]
            specs[g, f] = BinSpec(f, "numeric", "quantile", edges, 0, g)
            plans[g, f] = None, edges, widths[g, f]
    integral = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    parts = []
    if numeric:
        text = F.when(F.col("num").isNotNull(), value_text(F.col("num"), F.col("feature").isin(integral)))
        parts.append(bin_counts(df, numeric, by, y, plans).withColumn("txt", text))
    if categorical:
        good, bad = (F.count(F.lit(1)), F.lit(0).cast("long")) if y is None else (F.count_if(F.col(y) == 0), F.count_if(F.col(y) == 1))
        texts = long_text(df, categorical, keep=[*by, *([y] if y else [])]).groupBy(*by, "feature", F.col("value").alias("txt"))
        none = {"qb": F.lit(None).cast("int"), "eb": F.lit(None).cast("int"), "num": F.lit(None).cast("double")}
        parts.append(texts.agg(good.alias("good"), bad.alias("bad")).withColumns(none))
    if not parts:
        raise ValueError("no feature columns")
    # small (bins per feature plus one row per text level) and read several times below
    counted = materialize(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
    if categorical:
        for r in counted.where(F.col("feature").isin(list(categorical))).groupBy(*by, "feature").count().collect():
            g = tuple(r[b] for b in by)
            specs[g, r["feature"]] = BinSpec(r["feature"], "categorical", "value", [], int(r["count"]), g)
    if widths:
        ne = counted.where(F.col("qb").isNotNull()).groupBy(*by, "feature").agg(
            F.count_distinct("qb").alias("nq"), F.count_distinct("eb").alias("ne")
        ).collect()
        for r in ne:
            key = tuple(r[b] for b in by), r["feature"]
            sp = specs[key]
            if int(r["nq"]) >= 3 or always_quantile:
                sp.method, sp.n_bins = "quantile", int(r["nq"])
            else:
                sp.method, sp.edges, sp.n_bins = "equal_width", widths[key], int(r["ne"])
    choice = spark.createDataFrame(
        [tuple(sp.group) + (sp.feature, sp.method == "equal_width") for sp in specs.values()],
        T.StructType([df.schema[b] for b in by] + [T.StructField("feature", T.StringType()), T.StructField("_eq", T.BooleanType())]),
    )
    bins = counted.join(F.broadcast(choice), [*by, "feature"]).select(
        *by, "feature", F.when(F.col("_eq"), F.col("eb")).otherwise(F.col("qb")).alias("bidx"), "num", "txt", "good", "bad"
    )
    counts = bins.groupBy(*by, "feature", "bidx", "num", "txt").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return list(specs.values()), counts


def fit_bins(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    by: Sequence[str] = (),
    max_values: int = 10,
    always_quantile: bool = False,
) -> list[BinSpec]:
    """Fit the safe bin rule for every (group, feature) of ``df``.

    ``always_quantile`` forces decile bins for numeric features (trend reports).
    """
    return fit_and_count(df, numeric, categorical, None, by, max_values, always_quantile)[0]


def specs_frame(spark, specs: Sequence[BinSpec], by_fields: Sequence[T.StructField] = ()) -> DataFrame:
    rows = [tuple(s.group) + (s.feature, s.kind, s.method, list(s.edges), int(s.n_bins)) for s in specs]
    return spark.createDataFrame(rows, _edges_schema(list(by_fields)))


def woe_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add pg, pb, woe per bin; totals come from a small per-feature aggregate."""
    by = list(by)
    tot = counts.groupBy(*by, "feature").agg(
        F.sum("good").alias("G0"), F.sum("bad").alias("B0"), F.count(F.lit(1)).alias("nb")
    )
    j = counts.join(F.broadcast(tot), [*by, "feature"])
    G = F.greatest(F.col("G0"), F.lit(1))
    B = F.greatest(F.col("B0"), F.lit(1))
    pg = (F.col("good") + 0.5) / (G + 0.5 * F.col("nb"))
    pb = (F.col("bad") + 0.5) / (B + 0.5 * F.col("nb"))
    return j.withColumn("pg", pg).withColumn("pb", pb).withColumn("woe", F.log(F.col("pg") / F.col("pb")))


def iv_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, iv): sum (pg - pb) woe, 0 with fewer than 2 bins or one class."""
    by = list(by)
    w = woe_table(counts, by)
    return w.groupBy(*by, "feature").agg(
        F.sum((F.col("pg") - F.col("pb")) * F.col("woe")).alias("_iv"),
        F.first("nb").alias("nb"),
        F.first("G0").alias("G0"),
        F.first("B0").alias("B0"),
    ).select(
        *by,
        "feature",
        F.when((F.col("nb") < 2) | (F.col("G0") == 0) | (F.col("B0") == 0), F.lit(0.0)).otherwise(F.col("_iv")).alias("iv"),
    )


WINDOW_BIN_LIMIT = 100_000


def numbered_bins(woe: DataFrame, by: Sequence[str] = (), max_bins: int | None = None) -> DataFrame:
    """Number the bins of each feature 1.. in value order (numeric, then text) or interval order.

    When the largest bin count per feature is known to be at most
    ``WINDOW_BIN_LIMIT`` a window per feature does it (one task per feature
    holds at most that many rows); otherwise, or when unknown, the bins are
    numbered with the distributed ordered prefix.
    """
    order = [F.col("bidx").asc_nulls_first(), F.col("num").asc_nulls_first(), F.col("txt").asc_nulls_first()]
    if max_bins is not None and max_bins <= WINDOW_BIN_LIMIT:
        w = Window.partitionBy(*by, "feature").orderBy(*order)
        return woe.withColumn("bin", F.row_number().over(w).cast("int"))
    out = ordered_prefix(woe, [*by, "feature"], order)
    return out.withColumn("bin", (F.col("_pos") + 1).cast("int")).drop("_pos")
