"""Column resolution and schema checks run on metadata before heavy work."""

from __future__ import annotations

import difflib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def resolve_column(columns: Sequence[str], name: str) -> tuple[str | None, str, list[str]]:
    """Find ``name`` among ``columns``: exact, trimmed, then case-insensitive.

    Returns (resolved or None, how, suggestions); suggestions are up to three
    close names (similarity ratio >= 0.6) for a missing name.
    """
    if name in columns:
        return name, "exact", []
    trimmed = name.strip()
    if trimmed in columns:
        return trimmed, "trimmed", []
    lowered = {c.lower(): c for c in reversed(list(columns))}
    if trimmed.lower() in lowered:
        return lowered[trimmed.lower()], "case_insensitive", []
    close = difflib.get_close_matches(trimmed, list(columns), n=3, cutoff=0.6)
    if len(close) < 3:
        extra = difflib.get_close_matches(trimmed.lower(), [c.lower() for c in columns], n=3, cutoff=0.6)
        for e in extra:
            real = lowered[e]
            if real not in close and len(close) < 3:
                close.append(real)
    return None, "missing", close


def schema_check(spark: SparkSession, df: DataFrame, requested: Sequence[str]) -> DataFrame:
    """One row per requested name: resolved column, how it was found, suggestions."""
    rows = [(r, *resolve_column(df.columns, r)) for r in requested]
    schema = T.StructType(
        [
            T.StructField("requested", T.StringType()),
            T.StructField("resolved", T.StringType()),
            T.StructField("how", T.StringType()),
            T.StructField("suggestions", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def validate_roles(df: DataFrame, target: str, date: str | None = None, group: str | None = None) -> None:
    """Raise with a case-insensitive hint when a role column is absent."""
    for role, name in (("target", target), ("date", date), ("group", group)):
        if name is None or name in df.columns:
            continue
        resolved, how, close = resolve_column(df.columns, name)
        hint = f" (did you mean {resolved!r}?)" if resolved else (f" (close: {close})" if close else "")
        raise ValueError(f"{role} column {name!r} not found{hint}")


def validate_schema(columns: Sequence[str], required: Sequence[str], optional: Sequence[str] = ()) -> dict:
    """Resolve required and optional names; missing required names raise with suggestions."""
    resolved, missing = {}, []
    for name in list(required) + list(optional):
        got, how, close = resolve_column(columns, name)
        if got is None and name in required:
            missing.append(f"{name!r} (close: {close})" if close else repr(name))
        resolved[name] = got
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return resolved


def diff_schemas(left: DataFrame, right: DataFrame) -> dict[str, list[str]]:
    """Column-set differences between two frames (e.g. train and test)."""
    a, b = set(left.columns), set(right.columns)
    return {
        "only_left": sorted(a - b),
        "only_right": sorted(b - a),
        "common": [c for c in left.columns if c in b],
    }
