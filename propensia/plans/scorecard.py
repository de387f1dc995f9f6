"""Scorecard statistics on the curated panel: bin definitions, information
value, weight of evidence (map, transform, trend) and their stability over
months, plus population / characteristic stability of features.

Bins are fitted on labelled training rows; everything is long-form so all
features (and all months) are handled by the same few jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.functions.columns import iv_strength, month_key, psi_status

from propensia.operators.binning import (
    BinSpec,
    bin_index,
    fit_and_count,
    fit_bins,
    iv_from_counts,
    numbered_bins,
    specs_frame,
    woe_table,
)
from propensia.operators.longform import long_mixed
from propensia.operators.psi import psi_long
from propensia.plans import tables
from propensia.plans.panel import DEFAULT_SPEC, DEFAULT_WINDOWS, PanelSpec, Windows, feature_columns, in_months, labelled


def labelled_train(p: DataFrame, windows: Windows = DEFAULT_WINDOWS, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return labelled(in_months(p, windows.train, spec), spec)


def complete_specs(specs: list[BinSpec], features: Sequence[str], kinds: dict[str, str]) -> list[BinSpec]:
    """Add a value-method spec with no bins for features that had no fitting values."""
    have = {s.feature for s in specs if not s.group}
    return specs + [BinSpec(f, kinds[f], "value", [], 0) for f in features if f not in have]


def bin_definitions(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> list[BinSpec]:
    kinds = {**{c: "numeric" for c in numeric}, **{c: "categorical" for c in categorical}}
    return complete_specs(fit_bins(rows, numeric, categorical), list(numeric) + list(categorical), kinds)


def safe_bin_edges(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    p = tables.curated(spark, tables_dir, months=windows.train)
    num, cat = feature_columns(p)
    specs = bin_definitions(labelled_train(p, windows), num, cat)
    rows = [(s.feature, s.method, [float(e) for e in s.edges], int(s.n_bins)) for s in specs]
    return spark.createDataFrame(rows, "feature string, method string, edges array<double>, n_bins int")


def iv_of(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], y: str, by: Sequence[str] = (), stats: dict | None = None) -> DataFrame:
    """(by..., feature, iv, strength) for every feature with values; bins fitted on ``rows`` per group.

    A few passes over the rows (see :func:`fit_and_count`); the small result
    is computed eagerly.
    """
    by = list(by)
    spark = rows.sparkSession
    _, counts = fit_and_count(rows.where(F.col(y).isin(0, 1)), numeric, categorical, y, by, stats=stats)
    iv = iv_from_counts(counts, by)
    return spark.createDataFrame(iv.collect(), iv.schema).withColumn("strength", iv_strength(F.col("iv")))


def iv_table_of(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], y: str, stats: dict | None = None) -> DataFrame:
    """IV per feature; a feature without values gets iv 0. ``stats`` (exact per-feature
    stats of exactly these labelled rows) saves the first pass."""
    spark = rows.sparkSession
    iv = iv_of(rows, numeric, categorical, y, stats=stats)
    feats = spark.createDataFrame([(f,) for f in list(numeric) + list(categorical)], "feature string")
    return feats.join(iv, "feature", "left").select(
        "feature", F.coalesce("iv", F.lit(0.0)).alias("iv"), iv_strength(F.coalesce("iv", F.lit(0.0))).alias("strength")
    )


def iv_table(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    p = tables.curated(spark, tables_dir, months=windows.train)
    num, cat = feature_columns(p)
    return iv_table_of(labelled_train(p, windows), num, cat, DEFAULT_SPEC.target)


def woe_bins(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], y: str, always_quantile: bool = False) -> tuple[list[BinSpec], DataFrame]:
    """Fitted specs and the numbered WoE table (feature, bin, value, lo, hi, good, bad, woe)."""
    spark = rows.sparkSession
    specs, counts = fit_and_count(rows.where(F.col(y).isin(0, 1)), numeric, categorical, y, always_quantile=always_quantile)
    sdf = specs_frame(spark, specs)
    w = numbered_bins(woe_table(counts), max_bins=max((s.n_bins for s in specs), default=0))
    w = w.join(F.broadcast(sdf.select("feature", "edges")), "feature")
    table = w.select(
        "feature",
        "bin",
        F.col("txt").alias("value"),
        F.when(F.col("bidx").isNotNull(), F.element_at("edges", F.col("bidx"))).alias("lo"),
        F.when(F.col("bidx").isNotNull(), F.element_at("edges", F.col("bidx") + 1)).alias("hi"),
        F.col("good").cast("long").alias("good"),
        F.col("bad").cast("long").alias("bad"),
        "woe",
        "bidx",
        "num",
    )
    return specs, table


def woe_map(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    p = tables.curated(spark, tables_dir, months=windows.train)
    num, cat = feature_columns(p)
    _, table = woe_bins(labelled_train(p, windows), num, cat, DEFAULT_SPEC.target)
    return table.drop("bidx", "num")


WOE_FEATURES = ("total_credit_amt_3m", "digital_txn_ratio_1m", "segment", "existing_product_count")
MAX_INLINE_LEVELS = 1000


def woe_columns(df: DataFrame, specs: list[BinSpec], table: DataFrame) -> DataFrame:
    """Add ``<feature>_woe`` for each spec: the train WoE of the value's bin, 0.0 if NULL or unseen.

    Interval bins and small value maps become inline expressions; a large
    value map (many categories) is applied with a join instead of being
    inlined or broadcast.
    """
    out = df
    rows = {}
    small = [s.feature for s in specs if s.method != "value" or s.n_bins <= MAX_INLINE_LEVELS]
    if small:
        # bounded: interval bins (<= 10 per feature) and value maps checked against MAX_INLINE_LEVELS
        for r in table.where(F.col("feature").isin(small)).select("feature", "bidx", "value", "woe").collect():
            rows.setdefault(r["feature"], []).append(r)
    for s in specs:
        name = f"{s.feature}_woe"
        entries = rows.get(s.feature, [])
        if s.method != "value":
            by_idx = {int(r["bidx"]): float(r["woe"]) for r in entries}
            arr = F.array(*[F.lit(by_idx.get(i, 0.0)) for i in range(1, max(len(s.edges), 2))])
            idx = bin_index(F.col(s.feature).cast("double"), F.array(*[F.lit(float(e)) for e in s.edges]))
            expr = F.when(F.col(s.feature).isNull(), F.lit(0.0)).otherwise(F.coalesce(F.element_at(arr, idx), F.lit(0.0)))
            out = out.withColumn(name, expr)
        elif s.feature in small:
            m = F.create_map(*[x for r in entries for x in (F.lit(r["value"]), F.lit(float(r["woe"])))]) if entries else None
            expr = F.coalesce(m[F.col(s.feature).cast("string")], F.lit(0.0)) if m is not None else F.lit(0.0)
            out = out.withColumn(name, expr)
        else:
            lk = table.where(F.col("feature") == s.feature).select(F.col("value").alias("_k"), F.col("woe").alias(name))
            out = out.join(lk, F.col(s.feature).cast("string") == F.col("_k"), "left").drop("_k").withColumn(
                name, F.coalesce(F.col(name), F.lit(0.0))
            )
    return out


def woe_transform(
    spark: SparkSession, tables_dir: str, features: Sequence[str] = WOE_FEATURES, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    num, cat = feature_columns(tables.panel(spark, tables_dir))
    fnum = [f for f in features if f in num]
    fcat = [f for f in features if f in cat]
    needed = [DEFAULT_SPEC.group, DEFAULT_SPEC.date, DEFAULT_SPEC.target, *fnum, *fcat]
    p = tables.curated(spark, tables_dir, months=windows.months, columns=needed)
    specs, table = woe_bins(labelled_train(p, windows), fnum, fcat, DEFAULT_SPEC.target)
    have = {s.feature for s in specs}
    out = woe_columns(p, specs, table)
    cols = [F.col(f"{f}_woe") if f in have else F.lit(0.0).alias(f"{f}_woe") for f in features]
    return out.select(DEFAULT_SPEC.group, DEFAULT_SPEC.date, *cols)


def woe_trend(spark: SparkSession, tables_dir: str, top: int = 6, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Decile WoE for the ``top`` numeric features by IV, with a monotonic flag."""
    p = tables.curated(spark, tables_dir, months=windows.train)
    num, cat = feature_columns(p)
    lt = labelled_train(p, windows)
    iv = iv_table_of(lt, num, [], DEFAULT_SPEC.target)
    chosen = [r["feature"] for r in iv.orderBy(F.col("iv").desc(), F.col("feature").asc()).limit(top).collect()]
    _, table = woe_bins(lt, chosen, [], DEFAULT_SPEC.target, always_quantile=True)
    w = Window.partitionBy("feature").orderBy("bin")
    d = table.withColumn("_d", F.col("woe") - F.lag("woe").over(w))
    flags = d.groupBy("feature").agg(
        (F.coalesce(F.min("_d"), F.lit(0.0)) >= 0).alias("_up"), (F.coalesce(F.max("_d"), F.lit(0.0)) <= 0).alias("_down")
    )
    return table.join(flags, "feature").select("feature", "bin", "lo", "hi", "woe", (F.col("_up") | F.col("_down")).alias("monotonic"))


def monthly_iv_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IV of every feature within each month, bins fitted on that month's labelled rows."""
    p = tables.curated(spark, tables_dir)
    num, cat = feature_columns(p)
    lab = labelled(p).withColumn("month", month_key(DEFAULT_SPEC.date))
    iv = iv_of(lab, num, cat, DEFAULT_SPEC.target, by=["month"])
    months = lab.select("month").distinct()
    feats = spark.createDataFrame([(f,) for f in num + cat], "feature string")
    grid = feats.crossJoin(F.broadcast(months))
    return grid.join(iv, ["month", "feature"], "left").select(
        "feature", "month", F.coalesce("iv", F.lit(0.0)).alias("iv"), iv_strength(F.coalesce("iv", F.lit(0.0))).alias("strength")
    )


def _kinds(num: Sequence[str], cat: Sequence[str]) -> dict[str, str]:
    return {**{c: "numeric" for c in num}, **{c: "categorical" for c in cat}}


def psi_of(expected: DataFrame, actual: DataFrame, num: Sequence[str], cat: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    e = long_mixed(expected, num, cat)
    a = long_mixed(actual, num, cat, keep=list(groups))
    return psi_long(e, a, _kinds(num, cat), groups=list(groups))


def psi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of every feature between the earliest and the latest month."""
    month = month_key(DEFAULT_SPEC.date)
    first, last = tables.raw_panel(spark, tables_dir).agg(F.min(month), F.max(month)).first()
    if first == last:
        return spark.createDataFrame([], "feature string, psi double, status string")
    earliest, latest = (tables.panel(spark, tables_dir, months=[m]) for m in (first, last))
    num, cat = feature_columns(earliest)
    psi = psi_of(earliest, latest, num, cat)
    feats = spark.createDataFrame([(f,) for f in num + cat], "feature string")
    return feats.join(psi, "feature", "left").select("feature", "psi", psi_status(F.col("psi")).alias("status"))


def monthly_feature_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of every feature in each later month against the earliest month."""
    p = tables.curated(spark, tables_dir).withColumn("month", month_key(DEFAULT_SPEC.date))
    num, cat = feature_columns(p)
    first = p.agg(F.min("month").alias("m0")).first()["m0"]
    later = p.where(F.col("month") > first)
    psi = psi_of(p.where(F.col("month") == first), later, num, cat, groups=["month"])
    grid = spark.createDataFrame([(f,) for f in num + cat], "feature string").crossJoin(F.broadcast(later.select("month").distinct()))
    return grid.join(psi, ["feature", "month"], "left").select("feature", "month", "psi", psi_status(F.col("psi")).alias("status"))


def csi_table(spark: SparkSession, tables_dir: str, top: int = 20, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """The ``top`` least stable cleaned numeric features, train vs out-of-time."""
    from propensia.plans.cleaning import fit_cleaning
    from propensia.plans.panel import split_train_oot, tag_split

    num, _ = feature_columns(tables.panel(spark, tables_dir))
    p = tables.curated(spark, tables_dir, months=windows.months, columns=[DEFAULT_SPEC.date, *num])
    train, _ = split_train_oot(p, windows)
    state = fit_cleaning(train, num, [])
    cleaned = state.transform(tag_split(p, windows))
    kept = [c for c in num if c not in state.dropped]
    psi = psi_of(cleaned.where(F.col("split") == "train"), cleaned.where(F.col("split") == "oot"), kept, [])
    feats = spark.createDataFrame([(f,) for f in kept], "feature string")
    j = feats.join(psi, "feature", "left")
    w = Window.orderBy(F.col("psi").desc_nulls_last(), F.col("feature").asc())
    return j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "rank", "feature", "psi", F.coalesce(F.col("psi") > 0.25, F.lit(False)).alias("unstable")
    )
