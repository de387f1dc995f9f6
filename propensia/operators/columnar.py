"""Exact statistics of many numeric columns, read as arrays column by column.

Turning every value into a row of its own costs a hash-table update or a shuffled
row per value. Here tasks read blocks of rows as arrays and pass on summaries,
whose size follows the number of blocks.

Quantiles are exact. The first pass keeps evenly spaced order statistics of every
block. Together they bound how many values of the whole column lie below any of
them, which gives two values that enclose each wanted order statistic. The second
pass counts the values below the two and passes on only those between them.

NULL and NaN are missing values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 1 << 17
POINTS = 1024
MAX_LEVELS = 50


def as_doubles(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, *[F.col(c).cast("double").alias(f"_n{i}") for i, c in enumerate(columns)])


def blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def grouped(table: pa.Table, by: Sequence[str]) -> Iterator[tuple[tuple, np.ndarray | slice]]:
    """(group, its rows) of a block."""
    if not by:
        yield (), slice(None)
        return
    number = table.select(by).to_pandas().groupby(list(by), dropna=False, sort=False).ngroup().to_numpy()
    order = np.argsort(number, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        yield tuple(table[b][int(rows[0])].as_py() for b in by), rows


def batch_of(rows: list[tuple], table: pa.Table, by: Sequence[str], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows that begin with the group, in the types of the block they come from."""
    schema = pa.schema([table.schema.field(b) for b in by] + [pa.field(name, kind) for name, kind in fields.items()])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def kept_ranks(n: int, points: int) -> np.ndarray:
    """Ranks of the order statistics that a block of ``n`` values passes on."""
    return np.unique(np.append(np.arange(0, n, max(1, n // points)), n - 1))


def enclosing(sizes: Sequence[int], parts: Sequence[np.ndarray], probs: Sequence[float], points: int) -> tuple[list[float], list[float]]:
    """Per probability, two values with the order statistics on either side of it between them."""
    ranks = [kept_ranks(n, points) for n in sizes]
    values = np.concatenate(parts)
    order = np.argsort(values)
    values = values[order]
    # at least this many values are <= the point, at most this many are < the point
    upto = np.cumsum(np.concatenate([np.diff(r, prepend=-1) for r in ranks])[order])
    below = np.cumsum(np.concatenate([np.diff(r, append=n) for r, n in zip(ranks, sizes, strict=True)])[order])
    distinct, first = np.unique(values, return_index=True)
    upto = upto[np.append(first[1:], len(values)) - 1]
    below = np.append(0, below)[first]
    n = sum(sizes)
    rank = np.floor(np.array(probs) * (n - 1)).astype(int)
    low = distinct[np.searchsorted(below, rank, side="right") - 1]
    high = distinct[np.searchsorted(upto, np.minimum(rank + 2, n))]
    return low.tolist(), high.tolist()


def column_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), probs: Sequence[float] = (), levels: int = MAX_LEVELS, points: int = POINTS
) -> dict[tuple[tuple, str], dict]:
    """(group, column) -> rows, n (values), nd, mn, mx, levels and the exact quantiles ``q``.

    ``nd`` counts distinct values up to ``levels``; a column with more has ``levels + 1``
    and no list of them.
    """
    columns, by, probs = list(columns), list(by), [float(p) for p in probs]
    if not columns:
        return {}
    data = as_doubles(df, columns, by)
    group_fields = [df.schema[b] for b in by]
    fields = {"column": pa.int32(), "rows": pa.int64(), "n": pa.int64(), "levels": pa.list_(pa.float64()), "points": pa.list_(pa.float64())}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            found, arrays = [], [table[f"_n{i}"].to_numpy() for i in range(len(columns))]
            for group, rows in grouped(table, by):
                for i, array in enumerate(arrays):
                    values = array[rows]
                    size = len(values)
                    values = np.sort(values[~np.isnan(values)]) + 0.0
                    distinct = values[np.append(True, values[1:] != values[:-1])] if len(values) else values
                    kept = values[kept_ranks(len(values), points)] if probs and len(values) else values[:0]
                    ends = distinct if len(distinct) <= levels else np.append(distinct[:levels], distinct[-1])
                    found.append((*group, i, size, len(values), ends, kept))
            yield batch_of(found, table, by, fields)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        filled = parts[parts.n > 0]
        low = high = None
        distinct = np.unique(np.concatenate([*filled.levels, []]))
        if probs and len(filled):
            low, high = enclosing(filled.n.tolist(), list(filled.points), probs, points)
        few = len(distinct) <= levels
        row = {b: parts[b].iloc[0] for b in by} | {
            "column": parts.column.iloc[0], "rows": parts.rows.sum(), "n": parts.n.sum(), "nd": len(distinct) if few else levels + 1,
            "mn": distinct[0] if len(distinct) else None, "mx": distinct[-1] if len(distinct) else None,
            "levels": distinct if few else None, "low": low, "high": high,
            "whole": bool((filled.n < 2 * points).all()),
        }
        return pd.DataFrame([row])

    part_schema = T.StructType([*group_fields, *T.DataType.fromDDL("column int, rows long, n long, levels array<double>, points array<double>")])
    stat_schema = T.StructType([*group_fields, *T.DataType.fromDDL(
        "column int, rows long, n long, nd long, mn double, mx double, levels array<double>, low array<double>, high array<double>, whole boolean"
    )])
    merged = data.mapInArrow(summarise, part_schema).groupBy(*by, "column").applyInPandas(merge, stat_schema).collect()
    stats = {(tuple(r[b] for b in by), r["column"]): r.asDict() for r in merged}
    open_brackets = {
        key: [(i, lo, hi) for i, (lo, hi) in enumerate(zip(r["low"], r["high"], strict=True)) if lo < hi]
        for key, r in stats.items() if r["low"] is not None and not r["whole"]
    }
    between = values_between(data, group_fields, {key: b for key, b in open_brackets.items() if b}, probs, {k: r["n"] for k, r in stats.items()})
    for key, r in stats.items():
        r["probs"], r["q"] = probs, None
        if r["low"] is not None:
            pairs = list(zip(r["low"], r["high"], strict=True))
            for i, low, high in between.get(key, ()):
                pairs[i] = low, high
            r["q"] = [interpolated(p * (r["n"] - 1), *pair) for p, pair in zip(probs, pairs, strict=True)]
    return {(group, columns[i]): r for (group, i), r in stats.items()}


def interpolated(position: float, low: float, high: float) -> float:
    part = position - np.floor(position)
    return float(low if part == 0 or low == high else (1 - part) * low + part * high)


def values_between(
    data: DataFrame, group_fields: list[T.StructField], brackets: dict[tuple[tuple, int], list[tuple[int, float, float]]], probs: Sequence[float], sizes: dict
) -> dict[tuple[tuple, int], list[tuple[int, float, float]]]:
    """The order statistics on either side of each probability, from the values inside its bracket."""
    if not brackets:
        return {}
    by = [f.name for f in group_fields]
    fields = {"column": pa.int32(), "prob": pa.int32(), "below": pa.int64(), "value": pa.list_(pa.float64()), "times": pa.list_(pa.int64())}

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            found = []
            for group, rows in grouped(table, by):
                for i in range(table.num_columns - len(by)):
                    if wanted := brackets.get((group, i)):
                        values = table[f"_n{i}"].to_numpy()[rows]
                        values = np.sort(values[~np.isnan(values)]) + 0.0
                        for prob, low, high in wanted:
                            start, end = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
                            found.append((*group, i, prob, start, *np.unique(values[start:end], return_counts=True)))
            if found:
                yield batch_of(found, table, by, fields)

    def pick(parts: pd.DataFrame) -> pd.DataFrame:
        first = parts.iloc[0]
        n = sizes[tuple(first[b] for b in by), int(first.column)]
        values, times = np.concatenate(list(parts.value)), np.concatenate(list(parts.times))
        order = np.argsort(values)
        rank = int(np.floor(probs[int(first.prob)] * (n - 1))) - parts.below.sum()
        upto = np.cumsum(times[order])
        low, high = values[order][np.searchsorted(upto, [rank, min(rank + 1, upto[-1] - 1)], side="right")]
        return pd.DataFrame([{b: first[b] for b in by} | {"column": first.column, "prob": first.prob, "low": low, "high": high}])

    part_schema = T.StructType([*group_fields, *T.DataType.fromDDL("column int, prob int, below long, value array<double>, times array<long>")])
    schema = T.StructType([*group_fields, *T.DataType.fromDDL("column int, prob int, low double, high double")])
    out: dict = {}
    for r in data.mapInArrow(cut_out, part_schema).groupBy(*by, "column", "prob").applyInPandas(pick, schema).collect():
        out.setdefault((tuple(r[b] for b in by), r["column"]), []).append((r["prob"], r["low"], r["high"]))
    return out


def bin_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str], y: str | None, plans: dict[tuple[tuple, str], tuple]) -> DataFrame:
    """(by..., feature, qb, eb, num, good, bad): rows per cell of two binnings, or per value.

    A plan is (levels, edges, other edges); with levels, rows are counted per value. Bins are
    closed on the right and open at both ends. ``good`` and ``bad`` are rows with ``y`` 0 and 1,
    without ``y`` all rows are good.
    """
    columns, by = list(columns), list(by)
    fields = {"feature": pa.string(), "qb": pa.int32(), "eb": pa.int32(), "num": pa.float64(), "good": pa.int64(), "bad": pa.int64()}
    label = F.lit(0) if y is None else F.col(y)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            found, labels = [], table["_y"].to_numpy()
            for group, rows in grouped(table, by):
                own = labels[rows]
                for i, column in enumerate(columns):
                    if (group, column) not in plans:
                        continue
                    levels, edges, others = plans[group, column]
                    values = table[f"_n{i}"].to_numpy()[rows]
                    there = ~np.isnan(values)
                    values, kind = values[there], own[there]
                    if levels is None:
                        cell = np.searchsorted(edges[1:-1], values) * len(others) + np.searchsorted(others[1:-1], values)
                    else:
                        cell = np.searchsorted(levels, values)
                    every, good, bad = np.bincount(cell), np.bincount(cell[kind == 0]), np.bincount(cell[kind == 1])
                    for c in np.flatnonzero(every):
                        place = (None, None, levels[c]) if levels is not None else (c // len(others) + 1, c % len(others) + 1, None)
                        found.append((*group, column, *place, good[c] if c < len(good) else 0, bad[c] if c < len(bad) else 0))
            if found:
                yield batch_of(found, table, by, fields)

    data = as_doubles(df.withColumn("_y", label.cast("double")), columns, [*by, "_y"])
    schema = T.StructType([df.schema[b] for b in by] + list(T.DataType.fromDDL("feature string, qb int, eb int, num double, good long, bad long")))
    return data.mapInArrow(count, schema).groupBy(*by, "feature", "qb", "eb", "num").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def gram_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """X'X of the rows without missing values."""
    k = len(columns)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for table in blocks(batches):
            x = np.column_stack([c.to_numpy() for c in table.columns])
            x = x[~np.isnan(x).any(1)]
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k, dtype="int32")), pa.array(total.ravel())], ["cell", "value"])

    sums = as_doubles(df, columns).mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(k * k)
    for r in sums:
        out[r["cell"]] = r["value"]
    return out.reshape(k, k)
