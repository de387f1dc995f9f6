"""The curated customer x month panel and its out-of-time windows.

Raw deliveries repeat records (identical copies) and restate (customer,
month) pairs with later loads. The curated panel keeps, per customer and
year-month, the record with the latest ``loaded_at`` (tie: greatest
``ref_code``), drops records without a month and turns NaN into NULL.
It is expressed as ``row_number() = 1`` over a window; Spark plans this as a
partial per-partition top-1 before the shuffle on (customer, month), so the
shuffle carries at most one row per key and partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.functions.columns import is_numeric_type, month_key, month_start


@dataclass(frozen=True)
class PanelSpec:
    """Roles of the panel columns."""

    target: str = "cc_conversion_next_1m"
    date: str = "snapshot_month"
    group: str = "customer_id"
    loaded_at: str = "loaded_at"
    record_id: str = "ref_code"

    def non_features(self) -> set[str]:
        return {self.group, self.date, "month", self.target, self.loaded_at}


DEFAULT_SPEC = PanelSpec()


def _months(lo: str, hi: str) -> list[str]:
    y, m = int(lo[:4]), int(lo[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= hi:
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


@dataclass(frozen=True)
class Windows:
    """Train and out-of-time month lists (yyyy-MM); disjoint, OOT strictly later."""

    train: tuple[str, ...] = field(default_factory=lambda: tuple(_months("2025-01", "2025-10")))
    oot: tuple[str, ...] = field(default_factory=lambda: tuple(_months("2025-11", "2025-12")))

    @property
    def months(self) -> tuple[str, ...]:
        return self.train + self.oot

    def __post_init__(self) -> None:
        if set(self.train) & set(self.oot):
            raise ValueError("train and OOT months overlap")
        if self.train and self.oot and max(self.train) >= min(self.oot):
            raise ValueError("every OOT month must come after every train month")

    @staticmethod
    def from_ranges(train_lo: str, train_hi: str, oot_lo: str, oot_hi: str) -> "Windows":
        return Windows(tuple(_months(train_lo, train_hi)), tuple(_months(oot_lo, oot_hi)))


DEFAULT_WINDOWS = Windows()


def normalise_nan(df: DataFrame) -> DataFrame:
    """NaN -> NULL in every float/double column, other columns untouched."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def curated_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """P: one row per (customer, year-month), latest load wins, NaN as NULL.

    ``snapshot_month`` keeps its delivered value (a month-end date stays);
    use :func:`with_month` for the ``yyyy-MM`` key.
    """
    dated = raw.where(F.col(spec.date).isNotNull()).withColumn("_m", month_start(spec.date))
    best = latest_per_key(
        dated, [spec.group, "_m"], [F.col(spec.loaded_at).desc_nulls_last(), F.col(spec.record_id).desc_nulls_last()]
    ).drop("_m")
    return normalise_nan(best)


def with_month(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn("month", month_key(spec.date))


def labelled(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose target is a known 0/1 outcome."""
    return df.where(F.col(spec.target).isin(0, 1))


def in_months(df: DataFrame, months: Sequence[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose snapshot year-month is in ``months`` (a pushed date range plus the exact test)."""
    months = sorted(months)
    if not months:
        return df.where(F.lit(False))
    lo = F.to_date(F.lit(months[0] + "-01"))
    hi = F.last_day(F.to_date(F.lit(months[-1] + "-01")))
    d = F.col(spec.date)
    return df.where((d >= lo) & (d <= hi) & month_key(d).isin(list(months)))


def feature_columns(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature columns in table order."""
    skip = spec.non_features()
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        (num if is_numeric_type(f.dataType) else cat).append(f.name)
    return num, cat


def split_train_oot(p: DataFrame, windows: Windows = DEFAULT_WINDOWS, spec: PanelSpec = DEFAULT_SPEC):
    """(train, oot) rows of the panel by month lists; other months go to neither."""
    return in_months(p, windows.train, spec), in_months(p, windows.oot, spec)


def tag_split(p: DataFrame, windows: Windows = DEFAULT_WINDOWS, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``split`` = train / oot and keep only rows of either window."""
    m = month_key(spec.date)
    lo = F.to_date(F.lit(min(windows.train + windows.oot) + "-01"))
    hi = F.last_day(F.to_date(F.lit(max(windows.train + windows.oot) + "-01")))
    d = F.col(spec.date)
    return (
        p.where((d >= lo) & (d <= hi))
        .withColumn("split", F.when(m.isin(list(windows.train)), "train").when(m.isin(list(windows.oot)), "oot"))
        .where(F.col("split").isNotNull())
    )
