"""Wide-to-long reshaping so per-feature statistics run as one grouped job.

A per-column loop launches one job per column, and ``count(DISTINCT c)`` over
many columns makes Spark copy every row once per column (Expand). Instead each
row is exploded into (feature, value) pairs and a single ``groupBy(feature,
value)`` with map-side partial aggregation does the work; the shuffle carries
at most one row per distinct (feature, value) per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.operators.columnar import column_stats


def long_numeric(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), drop_nulls: bool = True) -> DataFrame:
    """(keep..., feature, value double) with one row per (row, numeric column)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    out = df.select(*keep, F.inline(pairs))
    return out.where(F.col("value").isNotNull()) if drop_nulls else out


def long_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), drop_nulls: bool = True) -> DataFrame:
    """(keep..., feature, value string) with one row per (row, column), values cast to text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    out = df.select(*keep, F.inline(pairs))
    return out.where(F.col("value").isNotNull()) if drop_nulls else out


def long_mixed(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], keep: Sequence[str] = (), drop_nulls: bool = True
) -> DataFrame:
    """(keep..., feature, num double, txt string) for non-NULL values of both kinds.

    Numeric features fill ``num`` only (formatting every number as text would
    dominate the cost); categorical ones fill only ``txt``.
    """
    items = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("txt"))
        for c in numeric
    ] + [
        F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("txt"))
        for c in categorical
    ]
    if not items:
        raise ValueError("no feature columns")
    out = df.select(*keep, F.inline(F.array(*items)))
    return out.where(F.col("num").isNotNull() | F.col("txt").isNotNull()) if drop_nulls else out


def feature_stats(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], probs: Sequence[float] = ()) -> dict[str, dict]:
    """Per feature: rows, n (values), n_null and nd (distinct values).

    Numeric features also have what :func:`column_stats` gives, among it the exact
    quantiles ``q`` of ``probs``; text features have their exact ``nd`` and ``mode``, the
    most frequent value (tie: smallest in binary order).
    """
    out = {f: r for (_, f), r in column_stats(df, numeric, probs=probs).items()}
    if categorical:
        value, c = F.col("value"), F.col("c")
        counts = long_text(df, list(categorical), drop_nulls=False).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
        stats = counts.groupBy("feature").agg(
            F.sum("c").alias("rows"),
            F.coalesce(F.sum(F.when(value.isNotNull(), c)), F.lit(0)).alias("n"),
            F.count("value").alias("nd"),
            F.min_by("value", F.when(value.isNotNull(), F.struct(-c, value))).alias("mode"),
        )
        out |= {r["feature"]: r.asDict() for r in stats.collect()}
    for r in out.values():
        r["n_null"] = r["rows"] - r["n"]
    return out


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: total rows in ``_rows`` and NULL (or NaN) count per column; a single pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        dt = df.schema[c].dataType.simpleString()
        isnull = F.col(c).isNull() | F.isnan(c) if dt in ("double", "float") else F.col(c).isNull()
        aggs.append(F.count_if(isnull).alias(c))
    return df.agg(*aggs)


def null_counts_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n_null, rows) long form of :func:`null_counts`."""
    wide = null_counts(df, columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("n_null")) for c in columns])
    return wide.select(F.col("_rows").alias("rows"), F.inline(pairs)).select("column", "n_null", "rows")
