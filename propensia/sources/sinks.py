"""Report sinks: small report tables written as CSV (one file, header) or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report table. Reports are small (features, bins, trials, months), so CSV
    output is coalesced to one file with a header; Parquet keeps Spark's layout."""
    if fmt == "csv":
        df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def write_reports(reports: dict[str, DataFrame], base: str, fmt: str = "csv") -> list[str]:
    """Write each named report under ``base``/name; returns the paths."""
    paths = []
    for name, df in reports.items():
        path = f"{base.rstrip('/')}/{name}"
        write_report(df, path, fmt)
        paths.append(path)
    return paths
