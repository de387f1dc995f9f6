"""Train-fitted cleaning: drop mostly-empty columns, clip outliers, fill gaps.

All fits use training rows only and become a small :class:`CleaningState`
(dropped columns, clip bounds, fill values) that is saved as JSON and applied
to any rows as one projection in the fixed order drop -> clip -> fill.
Quantiles are exact (linear interpolation) via the distributed quantile
operator; modes and distinct counts are long-form grouped jobs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import clip
from propensia.operators.columnar import column_stats
from propensia.operators.longform import feature_stats, long_numeric, long_text, null_counts_long
from propensia.plans import tables
from propensia.plans.panel import DEFAULT_SPEC, DEFAULT_WINDOWS, Windows, feature_columns, split_train_oot, tag_split
from propensia.session import scratch_path

PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


@dataclass
class CleaningState:
    numeric: list[str]
    categorical: list[str]
    dropped: list[str] = field(default_factory=list)
    bounds: dict[str, list[float]] = field(default_factory=dict)
    fills: dict[str, object] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "CleaningState":
        return CleaningState(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CleaningState":
        return CleaningState.from_json(spark.read.text(path).first()["value"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop, clip, then fill; numeric features come out as double."""
        out = []
        for f in df.schema.fields:
            c = f.name
            if c in self.dropped:
                continue
            if c in self.numeric:
                x = F.col(c).cast("double")
                if c in self.bounds:
                    lo, hi = self.bounds[c]
                    x = clip(x, float(lo), float(hi))
                if c in self.fills and self.fills[c] is not None:
                    x = F.coalesce(x, F.lit(float(self.fills[c])))
                out.append(x.alias(c))
            elif c in self.categorical:
                x = F.col(c)
                if c in self.fills and self.fills[c] is not None:
                    x = F.coalesce(x.cast("string"), F.lit(str(self.fills[c])))
                out.append(x.alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


def null_shares(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return {r["column"]: (r["n_null"] / r["rows"] if r["rows"] else 0.0) for r in null_counts_long(df, list(columns)).collect()}


def distinct_counts(df: DataFrame, numeric: Sequence[str]) -> dict[str, int]:
    if not numeric:
        return {}
    ln = long_numeric(df, list(numeric))
    rows = ln.groupBy("feature", "value").agg(F.lit(1).alias("_o")).groupBy("feature").count().collect()
    return {r["feature"]: int(r["count"]) for r in rows}


def numeric_quantiles(df: DataFrame, numeric: Sequence[str], probs: Sequence[float] = PROBS) -> dict[str, list[float]]:
    return {c: r["q"] for (_, c), r in column_stats(df, numeric, probs=probs).items() if r["q"] is not None}


def modes(df: DataFrame, categorical: Sequence[str]) -> dict[str, str]:
    """Most frequent value per column; ties go to the smallest value in binary order."""
    if not categorical:
        return {}
    counts = long_text(df, list(categorical)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("feature").agg(F.max("c").alias("mc"))
    top = counts.join(F.broadcast(best), "feature").where(F.col("c") == F.col("mc")).groupBy("feature").agg(F.min("value").alias("mode"))
    return {r["feature"]: r["mode"] for r in top.collect()}


def fit_cleaning(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_missing: float = 0.70,
    strategy: str = "winsorize_99",
    numeric_fill: str = "median",
    min_unique: int = 10,
) -> CleaningState:
    """Fit drop list, clip bounds and fill values on training rows.

    All come from the per-feature stats: NULL share, distinct count, exact
    quantiles of numeric features and modes of text features.
    """
    numeric, categorical = list(numeric), list(categorical)
    stats = feature_stats(train, numeric, categorical, probs=PROBS)
    shares = {f: (r["n_null"] / r["rows"] if r["rows"] else 0.0) for f, r in stats.items()}
    dropped = [c for c in numeric + categorical if shares.get(c, 0.0) > max_missing]
    num = [c for c in numeric if c not in dropped]
    cat = [c for c in categorical if c not in dropped]
    qs = {c: stats[c]["q"] for c in num if c in stats and stats[c]["q"] is not None}
    bounds = {}
    for c in num:
        if int(stats.get(c, {}).get("nd", 0)) <= min_unique or c not in qs:
            continue
        q01, q25, _, q75, q99 = qs[c]
        if strategy == "iqr_safe":
            iqr = q75 - q25
            lo, hi = q25 - 1.5 * iqr, q75 + 1.5 * iqr
        else:
            lo, hi = q01, q99
        if hi > lo:
            bounds[c] = [lo, hi]
    fills: dict[str, object] = {}
    if numeric_fill == "mean" and num:
        means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in num]).first().asDict()
    for c in num:
        if numeric_fill == "median":
            fills[c] = qs[c][2] if c in qs else 0.0
        elif numeric_fill == "mean":
            fills[c] = float(means[c]) if means.get(c) is not None else 0.0
        else:
            fills[c] = 0.0
    for c in cat:
        mode = stats.get(c, {}).get("mode")
        fills[c] = mode if mode is not None else "_missing_"
    return CleaningState(numeric=numeric, categorical=categorical, dropped=dropped, bounds=bounds, fills=fills)


def _train_and_features(spark: SparkSession, tables_dir: str, windows: Windows) -> tuple[DataFrame, list[str], list[str]]:
    train = tables.curated(spark, tables_dir, months=windows.train)
    return train, *feature_columns(train)


def drop_high_missing(spark: SparkSession, tables_dir: str, max_missing: float = 0.70, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    train = tables.panel(spark, tables_dir, months=windows.train)
    num, cat = feature_columns(train)
    nl = null_counts_long(train, num + cat)
    share = F.col("n_null") / F.col("rows")
    return nl.where((F.col("rows") > 0) & (share > max_missing)).select("column", share.alias("null_share"))


def fit_outlier_bounds(spark: SparkSession, tables_dir: str, strategy: str = "winsorize_99", windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    train, num, cat = _train_and_features(spark, tables_dir, windows)
    st = fit_cleaning(train, num, cat, strategy=strategy)
    rows = [(c, float(lo), float(hi)) for c, (lo, hi) in st.bounds.items()]
    return spark.createDataFrame(rows, "column string, lo double, hi double")


def fit_impute_values(spark: SparkSession, tables_dir: str, numeric_fill: str = "median", windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    train, num, cat = _train_and_features(spark, tables_dir, windows)
    st = fit_cleaning(train, num, cat, numeric_fill=numeric_fill)
    rows = [
        (c, "numeric" if c in num else "categorical", float(v) if c in num else None, None if c in num else str(v))
        for c, v in st.fills.items()
    ]
    return spark.createDataFrame(rows, "column string, kind string, num_fill double, text_fill string")


def clean_transform(
    spark: SparkSession, tables_dir: str, state_path: str | None = None, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Train and OOT rows of the panel, cleaned with train-fitted state, tagged by split.

    The fitted state is saved as JSON to ``state_path`` (default: a fresh
    folder under the session's checkpoint location).
    """
    p = tables.curated(spark, tables_dir, months=windows.months)
    train, _ = split_train_oot(p, windows)
    num, cat = feature_columns(p)
    st = fit_cleaning(train, num, cat)
    st.save(spark, state_path or scratch_path(spark, "cleaning-state"))
    return st.transform(tag_split(p, windows))


def smart_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-panel fills for columns that have NULLs: median for numbers, mode (or
    'unknown') for the rest, with the number of values filled."""
    p = tables.curated(spark, tables_dir)
    cols = [c for c in p.columns if c != DEFAULT_SPEC.target]
    kinds = {f.name: f.dataType for f in p.schema.fields}
    from propensia.functions.columns import is_numeric_type

    nulls = {r["column"]: int(r["n_null"]) for r in null_counts_long(p, cols).collect()}
    with_nulls = [c for c in cols if nulls.get(c, 0) > 0]
    num = [c for c in with_nulls if is_numeric_type(kinds[c])]
    other = [c for c in with_nulls if not is_numeric_type(kinds[c])]
    med = numeric_quantiles(p, num, [0.5])
    md = modes(p, other)
    rows = []
    for c in with_nulls:
        if c in num:
            fill = repr(float(med[c][0])) if c in med else None
        else:
            fill = md.get(c, "unknown")
        rows.append((c, fill, nulls[c]))
    return spark.createDataFrame(rows, "column string, fill string, n_filled bigint")


def legacy_outlier_caps(spark: SparkSession, tables_dir: str, min_unique: int = 10) -> DataFrame:
    num, _ = feature_columns(tables.panel(spark, tables_dir))
    p = tables.curated(spark, tables_dir, columns=num)
    nd = distinct_counts(p, num)
    qs = numeric_quantiles(p, num)
    rows = []
    for c in num:
        q = qs.get(c)
        if q is None:
            rows.append((c, None, None, None, None))
            continue
        q01, q25, _, q75, q99 = q
        iqr = q75 - q25
        ok = nd.get(c, 0) > min_unique and iqr > 0
        rows.append((c, q25 - 1.5 * iqr if ok else None, q75 + 1.5 * iqr if ok else None, q01, q99))
    return spark.createDataFrame(rows, "column string, iqr_lo double, iqr_hi double, win_lo double, win_hi double")


def approx_outlier_bounds(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000, min_unique: int = 10, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """1 % / 99 % bounds from a mergeable quantile sketch (rank error <= n / accuracy)."""
    train, num, cat = _train_and_features(spark, tables_dir, windows)
    shares = null_shares(train, num + cat)
    keep = [c for c in num if shares.get(c, 0.0) <= 0.70]
    ln = long_numeric(train, keep)
    approx = ln.groupBy("feature").agg(
        F.approx_count_distinct("value", 0.02).alias("nd_approx"),
        F.percentile_approx("value", F.array(F.lit(0.01), F.lit(0.99)), accuracy).alias("q"),
    )
    near = [r["feature"] for r in approx.where(F.col("nd_approx") <= 4 * min_unique).collect()]
    exact_nd = distinct_counts(train, near)
    rows = []
    for r in approx.collect():
        f = r["feature"]
        nd = exact_nd.get(f, r["nd_approx"])
        lo, hi = float(r["q"][0]), float(r["q"][1])
        if nd > min_unique and hi > lo:
            rows.append((f, lo, hi))
    return spark.createDataFrame(rows, "column string, lo double, hi double")
