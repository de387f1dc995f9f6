"""Profiling of the curated panel: target, months, columns, missingness,
moments, correlations with the target, class histograms, drift and imbalance.

Per-column statistics are single wide aggregates (one pass over the panel) or
long-form grouped jobs; nothing loops over columns with one job each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.functions.columns import imbalance_tier, month_key, pearson
from propensia.operators.longform import long_numeric, long_text, null_counts_long
from propensia.plans import tables
from propensia.plans.panel import DEFAULT_SPEC, PanelSpec, feature_columns, labelled


def target_profile(p: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col(spec.target)
    a = p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y.isNull()).alias("n_null"),
        F.count_distinct(y).alias("n_distinct"),
        F.count_if(y == 0).alias("n0"),
        F.count_if(y == 1).alias("n1"),
        F.count_if(y.isNotNull() & ~y.isin(0, 1)).alias("n_other"),
    )
    return a.select(
        "rows",
        "n_null",
        F.round(F.when(F.col("rows") > 0, 100 * F.col("n_null") / F.col("rows")), 2).alias("null_pct"),
        "n_distinct",
        (F.col("n_distinct") == 2).alias("is_binary"),
        "n0",
        "n1",
        "n_other",
        F.round(F.when(F.col("n0") + F.col("n1") > 0, F.col("n1") / (F.col("n0") + F.col("n1"))), 4).alias("pos_ratio"),
    )


# bytes per value used for the size estimate (text counted at 20 bytes)
TYPE_WIDTH = {"byte": 1, "short": 2, "integer": 4, "long": 8, "float": 4, "double": 8, "boolean": 1, "date": 4,
              "timestamp": 8, "timestamp_ntz": 8, "string": 20, "binary": 100, "decimal": 16}


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and an estimated size of the curated panel (sum of column type widths)."""
    p = tables.panel(spark, tables_dir)
    width = sum(TYPE_WIDTH.get(f.dataType.typeName(), 8) for f in p.schema.fields)
    return p.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(p.columns)).alias("columns"),
        F.round(F.col("rows") * F.lit(width) / F.lit(1024 * 1024), 2).alias("estimated_mb"),
    )


def profile_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_profile(tables.panel(spark, tables_dir))


def temporal_profile(p: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col(spec.target)
    return (
        p.groupBy(month_key(spec.date).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(y == 1).alias("positives"),
            F.min(spec.date).alias("first_date"),
            F.max(spec.date).alias("last_date"),
        )
        .select("month", "rows", "positives", F.round(F.col("positives") / F.col("rows"), 4).alias("pos_rate"), "first_date", "last_date")
    )


def profile_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_profile(tables.panel(spark, tables_dir))


def exact_distinct_counts(p: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """(column, n_distinct) exact over non-NULL values; text compared exactly."""
    parts = []
    if numeric:
        parts.append(long_numeric(p, numeric).groupBy("feature", "value").agg(F.lit(1).alias("_o")).groupBy("feature").count())
    if categorical:
        parts.append(long_text(p, categorical).groupBy("feature", "value").agg(F.lit(1).alias("_o")).groupBy("feature").count())
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select(F.col("feature").alias("column"), F.col("count").alias("n_distinct"))


def column_profile(p: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    num, cat = feature_columns(p, spec)
    spark = p.sparkSession
    feats = num + cat
    kinds = spark.createDataFrame([(c, "numeric" if c in num else "categorical", i) for i, c in enumerate(feats)], "column string, kind string, ord int")
    nulls = null_counts_long(p, feats)
    nd = exact_distinct_counts(p, num, cat)
    j = F.broadcast(kinds).join(nulls, "column").join(nd, "column", "left")
    n_d = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return j.select(
        "column",
        "kind",
        F.col("n_null").cast("long").alias("n_null"),
        F.when(F.col("rows") > 0, F.col("n_null") / F.col("rows")).alias("null_share"),
        n_d.alias("n_distinct"),
        (n_d <= 1).alias("is_constant"),
        ((F.col("kind") == "categorical") & (n_d > 50)).alias("is_high_card"),
    )


def month_rate_windows(spark: SparkSession, tables_dir: str, train: tuple[str, ...] | None = None, oot: tuple[str, ...] | None = None) -> DataFrame:
    """Monthly rows and positive rate with each month marked train, oot or outside."""
    from propensia.plans.panel import DEFAULT_WINDOWS

    train = train or DEFAULT_WINDOWS.train
    oot = oot or DEFAULT_WINDOWS.oot
    t = temporal_profile(tables.panel(spark, tables_dir))
    window = F.when(F.col("month").isin(list(train)), "train").when(F.col("month").isin(list(oot)), "oot").otherwise("outside")
    return t.select("month", "rows", "positives", "pos_rate", window.alias("window"))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(tables.panel(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.02, exact_below: int = 80) -> DataFrame:
    """Null counts exact; distinct counts from HyperLogLog++ (relative sd ``rsd``),
    recounted exactly for columns whose estimate is small so the constant and
    high-cardinality flags stay exact.

    The sketches run in long form, one per feature, so the aggregation buffer
    holds a single sketch however wide the panel is.
    """
    p = tables.curated(spark, tables_dir)
    num, cat = feature_columns(p)
    feats = num + cat
    nulls = null_counts_long(p, feats)
    approx_long = long_text(p, feats).groupBy(F.col("feature").alias("column")).agg(
        F.approx_count_distinct("value", rsd).alias("n_approx")
    )
    small = [r["column"] for r in approx_long.where(F.col("n_approx") <= exact_below).collect()]
    exact = exact_distinct_counts(p, [c for c in num if c in small], [c for c in cat if c in small]) if small else None
    j = nulls.join(approx_long, "column", "left")
    if exact is not None:
        j = j.join(exact, "column", "left")
        nd = F.coalesce(F.col("n_distinct"), F.col("n_approx"), F.lit(0))
    else:
        nd = F.coalesce(F.col("n_approx"), F.lit(0))
    return j.select(
        "column",
        F.col("n_null").cast("long").alias("n_null"),
        F.when(F.col("rows") > 0, F.col("n_null") / F.col("rows")).alias("null_share"),
        nd.cast("long").alias("n_distinct_approx"),
    )


def missingness_report(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    p = tables.panel(spark, tables_dir)
    num, cat = feature_columns(p)
    nl = null_counts_long(p, num + cat).withColumn("null_pct", F.round(F.try_divide(100 * F.col("n_null"), F.col("rows")), 2))
    w = Window.orderBy(F.col("null_pct").desc(), F.col("column").asc())
    return (
        nl.withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("n_over_50", F.count_if(F.col("null_pct") > 50).over(Window.partitionBy()))
        .where(F.col("rank") <= top)
        .select("rank", "column", "null_pct", "n_over_50")
    )


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = tables.panel(spark, tables_dir)
    num, _ = feature_columns(p)
    aggs = []
    for c in num:
        x = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.count(x).alias("n"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    wide = p.agg(*aggs)
    return wide.select(F.inline(F.array(*[F.col(c) for c in num]))).select(
        "column",
        "n",
        F.round("mean", 2).alias("mean"),
        F.round(F.when(F.col("n") >= 2, F.col("std")), 2).alias("std"),
        F.round("min", 2).alias("min"),
        F.round("max", 2).alias("max"),
    )


def correlations_with_target(p: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(column, corr) Pearson of each numeric feature with y over labelled rows, pairwise complete."""
    num, _ = feature_columns(p, spec)
    lab = labelled(p, spec)
    y = F.col(spec.target).cast("double")
    wide = lab.agg(*[pearson(F.col(c), y).alias(c) for c in num])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("corr")) for c in num])
    return wide.select(F.inline(pairs)).where(F.col("corr").isNotNull() & ~F.isnan("corr"))


def top_correlations(spark: SparkSession, tables_dir: str, top: int = 15) -> DataFrame:
    c = correlations_with_target(tables.panel(spark, tables_dir)).withColumn("abs_corr", F.abs("corr"))
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("column").asc())
    return c.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select("rank", "column", "corr", "abs_corr")


def hist_by_class(spark: SparkSession, tables_dir: str, n_bins: int = 20, top: int = 3) -> DataFrame:
    c = correlations_with_target(tables.panel(spark, tables_dir)).withColumn("abs_corr", F.abs("corr"))
    chosen = [r["column"] for r in c.orderBy(F.col("abs_corr").desc(), F.col("column").asc()).limit(top).collect()]
    lab = labelled(tables.curated(spark, tables_dir, columns=[*chosen, DEFAULT_SPEC.target]))
    ln = long_numeric(lab, chosen, keep=[DEFAULT_SPEC.target])
    rng = ln.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
    rows = []
    for r in rng:
        mn, mx = float(r["mn"]), float(r["mx"])
        edges = [mn, mx] if mx == mn else [float(x) for x in np.linspace(mn, mx, n_bins + 1)]
        rows.append((r["feature"], edges))
    edf = spark.createDataFrame(rows, "feature string, edges array<double>")
    j = ln.join(F.broadcast(edf), "feature")
    inner = F.slice("edges", 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    b = (F.size(F.filter(inner, lambda e: e <= F.col("value"))) + 1).cast("int")
    return (
        j.withColumn("bin", b)
        .groupBy("feature", "bin", F.col(DEFAULT_SPEC.target).alias("y"))
        .agg(F.count(F.lit(1)).alias("count"), F.first("edges").alias("edges"))
        .select(
            F.col("feature").alias("column"),
            "bin",
            F.col("y").cast("int").alias("y"),
            F.element_at("edges", F.col("bin")).alias("lo"),
            F.element_at("edges", F.least(F.col("bin") + 1, F.size("edges"))).alias("hi"),
            "count",
        )
    )


def pos_rate_drift(spark: SparkSession, tables_dir: str, rel_tol: float = 0.5, abs_tol: float = 0.01) -> DataFrame:
    t = temporal_profile(tables.panel(spark, tables_dir)).select("month", "pos_rate")
    med = t.agg(F.percentile("pos_rate", 0.5).alias("median"), F.count(F.lit(1)).alias("_k"))
    j = t.crossJoin(med)
    dev = F.abs(F.col("pos_rate") - F.col("median"))
    flagged = (F.col("_k") >= 2) & (F.col("median") > 0) & (dev / F.col("median") > rel_tol) & (dev > abs_tol)
    return j.select("month", "pos_rate", "median", F.coalesce(flagged, F.lit(False)).alias("flagged"))


def imbalance_frame(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col(spec.target)
    a = labelled(rows, spec).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    ratio = F.round(F.when(F.col("pos") + F.col("neg") > 0, F.col("pos") / (F.col("pos") + F.col("neg"))), 4)
    return a.select(
        "pos",
        "neg",
        ratio.alias("ratio"),
        imbalance_tier(ratio).alias("tier"),
        (F.col("neg") / F.greatest(F.col("pos"), F.lit(1))).cast("double").alias("scale_pos_weight"),
    )


def imbalance_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imbalance_frame(tables.panel(spark, tables_dir))
