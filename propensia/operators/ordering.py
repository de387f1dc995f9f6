"""Global positions and running sums in a total order, per group, without a
single-task window.

``Window.orderBy`` without a partition (or partitioned by a key holding most
of the rows) sends every row to one task. Here the rows are range-sorted
across all partitions, checkpointed so the layout is fixed, and tagged with
``monotonically_increasing_id`` (partition index in the high bits, row index
in the low bits). Per (group, partition) totals are tiny; their exclusive
prefix gives each partition's offset, and the running sums inside a partition
are computed while streaming over it in order. Groups must be few (report
groups such as model version x month), not data-sized.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.session import materialize

_LOW_BITS = (1 << 33) - 1


def ordered_prefix(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``_pos`` (0-based position in the group's order) and ``cum_<c>``
    (inclusive running sum of ``c`` in that order) for each of ``sum_cols``.

    ``order`` must be a total order within the group (add tie-break columns).
    """
    group_cols = list(group_cols)
    sum_cols = list(sum_cols)
    sorted_df = df.orderBy(*[F.col(g) for g in group_cols], *order).withColumn("_mid", F.monotonically_increasing_id())
    s = materialize(sorted_df).withColumn("_pid", F.shiftright("_mid", 33))
    tot = s.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("_mid").alias("_first"),
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
    )
    wt = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(
        *group_cols,
        "_pid",
        "_first",
        F.coalesce(F.sum("_cnt").over(wt), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(wt), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    joined = s.join(F.broadcast(off), [*group_cols, "_pid"]) if group_cols else s.join(F.broadcast(off), ["_pid"])
    joined = joined.withColumn("_pos", F.col("_off_n") + F.col("_mid") - F.col("_first"))
    if not sum_cols:
        return joined.drop("_mid", "_pid", "_first", "_off_n")
    out_fields = [f for f in joined.schema.fields] + [T.StructField(f"cum_{c}", T.DoubleType()) for c in sum_cols]
    out_schema = T.StructType(out_fields)
    keys = list(group_cols)

    def running(batches):
        carry: dict = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{f"cum_{c}": pd.Series(dtype="float64") for c in sum_cols})
                continue
            keys_of_rows = pd.Series(list(zip(*[pdf[k] for k in keys])) if keys else [()] * len(pdf), dtype=object)
            codes, uniques = pd.factorize(keys_of_rows)
            for c in sum_cols:
                vals = pd.Series(pdf[c].astype("float64").fillna(0.0).values)
                within = vals.groupby(codes).cumsum().values
                base = pd.Series([carry.get((uniques[i], c), 0.0) for i in range(len(uniques))]).values[codes]
                running_total = base + within
                pdf[f"cum_{c}"] = pdf[f"_off_{c}"].astype("float64").values + running_total
                last = pd.Series(running_total).groupby(codes).last()
                for code, v in last.items():
                    carry[(uniques[code], c)] = float(v)
            yield pdf

    out = joined.mapInPandas(running, out_schema)
    return out.drop("_mid", "_pid", "_first", "_off_n", *[f"_off_{c}" for c in sum_cols])


def earlier_max(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` of the rows that stand before in the order of ``order``, per group.

    ``order`` is unique. A group may hold most of the rows: they are range-sorted, each
    range looks back over its own rows, and the ranges before it add one value each.
    """
    ranges = materialize(df.orderBy(group, order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    tops = ranges.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_part")).agg(F.max(value).alias("_top"))
    whole = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = F.broadcast(tops.withColumn("_top", F.max("_top").over(whole)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part"))
    found = ranges.withColumn(name, F.max(value).over(before)).join(tops, same)
    return found.select(*df.columns, F.greatest(name, "_top").alias(name))
