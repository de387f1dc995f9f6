"""Column-level expressions: month keys, safe ratios, clipping, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def month_key(c: Column | str) -> Column:
    """Year-month text ``yyyy-MM`` of a date or timestamp; NULL stays NULL."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_start(c: Column | str) -> Column:
    """First day of the month as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL on a NULL input, a zero denominator or an infinite result."""
    r = F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
    return F.when(F.isnan(r) | (F.abs(r) == float("inf")), F.lit(None).cast("double")).otherwise(r)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (unlike bare least/greatest)."""
    return F.when(c.isNull(), c).when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def imbalance_tier(ratio: Column) -> Column:
    """Imbalance tier of a positive ratio: balanced, mild, moderate, severe, extreme, unknown."""
    return (
        F.when(ratio.isNull(), "unknown")
        .when(ratio >= 0.40, "balanced")
        .when(ratio >= 0.20, "mild")
        .when(ratio >= 0.05, "moderate")
        .when(ratio >= 0.01, "severe")
        .otherwise("extreme")
    )


def iv_strength(iv: Column) -> Column:
    """Information value strength bands."""
    return (
        F.when(iv.isNull(), F.lit(None))
        .when(iv < 0.02, "useless")
        .when(iv < 0.10, "weak")
        .when(iv < 0.30, "medium")
        .when(iv < 0.50, "strong")
        .otherwise("suspicious")
    )


def psi_status(psi: Column) -> Column:
    """Population stability status bands."""
    return (
        F.when(psi.isNull(), "unknown")
        .when(psi < 0.10, "stable")
        .when(psi < 0.25, "minor_drift")
        .otherwise("significant_drift")
    )


def psi_band(psi: Column) -> Column:
    """Score stability band used for model score PSI."""
    return (
        F.when(psi.isNull(), "unknown")
        .when(psi > 0.25, "unstable")
        .when(psi > 0.10, "minor_shift")
        .otherwise("stable")
    )


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson correlation over rows where both are non-NULL; NULL when
    undefined (fewer than 2 pairs or zero variance) instead of a division error."""
    x, y = x.cast("double"), y.cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
