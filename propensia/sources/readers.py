"""Sources: file scans, catalog tables, SQL, windowed panel scans and a registry.

Every reader returns a lazy DataFrame; projection and filters are expressed
declaratively so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import month_key


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def prune_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep the requested columns that exist, in table order; keep all if none match."""
    if not columns:
        return df
    wanted = set(columns)
    keep = [c for c in df.columns if c in wanted]
    return df.select(*keep) if keep else df


def scan_file(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet for a ``.parquet`` path, CSV with header and inferred types otherwise."""
    if path.lower().rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    return prune_columns(df, columns)


def scan_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog (Hive / lakehouse) table with optional column pruning."""
    return prune_columns(spark.table(table), columns)


def scan_lake(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet from an object-store or lake path with optional column pruning."""
    return prune_columns(spark.read.parquet(path), columns)


def scan_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run arbitrary Spark SQL as a source."""
    return spark.sql(query)


def scan_window(
    df: DataFrame,
    date_col: str,
    columns: Sequence[str] | None,
    month_lo: str,
    month_hi: str,
    sample_fraction: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """Columns C and months lo..hi (yyyy-MM, inclusive) of a panel, nothing deduplicated.

    The month test is written on the date column itself (first day of lo up to
    the last day of hi) so the Parquet reader gets a pushed range filter, and
    a month-end date still belongs to its own month.
    """
    lo = F.to_date(F.lit(month_lo + "-01"))
    hi = F.last_day(F.to_date(F.lit(month_hi + "-01")))
    d = F.col(date_col)
    out = df.where(d.isNotNull() & (d >= lo) & (d <= hi) & month_key(d).between(month_lo, month_hi))
    out = prune_columns(out, columns)
    if sample_fraction is not None and sample_fraction < 1.0:
        out = out.sample(fraction=sample_fraction, seed=seed)
    return out


class SourceRegistry:
    """Ordered name -> reader lookup; an unknown name raises KeyError."""

    def __init__(self) -> None:
        self._readers: dict[str, Callable[..., DataFrame]] = {}

    def register(self, key: str, reader: Callable[..., DataFrame]) -> None:
        self._readers[key] = reader

    def keys(self) -> list[str]:
        return list(self._readers)

    def get(self, key: str) -> Callable[..., DataFrame]:
        if key not in self._readers:
            raise KeyError(f"unknown source {key!r}; known: {', '.join(self._readers)}")
        return self._readers[key]

    def load(self, key: str, *args, **kwargs) -> DataFrame:
        return self.get(key)(*args, **kwargs)


def default_registry() -> SourceRegistry:
    reg = SourceRegistry()
    reg.register("file", scan_file)
    reg.register("table", scan_table)
    reg.register("lake", scan_lake)
    reg.register("sql", scan_sql)
    return reg
