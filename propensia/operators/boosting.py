"""Gradient-boosted trees whose fits run side by side as Spark tasks.

A parameter search needs many boosted fits of hundreds of trees each. Spark ML's
own boosting runs a Spark job for every level of every tree, which makes such a
search a matter of days. Here one fit is one task over at most ``max_rows`` rows,
so the cluster runs as many fits at once as it has cores, and scoring is spread
over all rows.

Trees minimise weighted log loss with second-order leaf values over binned
features. A node is a row: rows of ``feature`` above ``cut`` go to node
``child + 1``, others to ``child``; a leaf is its own child.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_SCHEMA = "tree int, node int, feature int, cut double, child int, value double, gain double"
_BINS = 64
_JOINT_CELLS = 4096
_FEW_CODES = 1 << 18
_ROUTED_ROWS = 1 << 14
_L2 = 1.0


def exact_sums(values: np.ndarray) -> np.ndarray:
    """Values rounded to a common step, so small that it doesn't matter and large enough
    that every sum of them is exact, in whatever order it is taken."""
    step = 2.0 ** (np.ceil(np.log2(max(np.abs(values).sum(), 1e-300))) - 52)
    return np.round(values / step) * step


def joint_codes(codes: np.ndarray, cells: int) -> list[tuple[list[int], list[int], np.ndarray]]:
    """(features, their bins, code) of groups of features with at most ``cells`` combinations of bins.

    One count over the combinations holds the counts of every feature of the group."""
    groups = []
    bins = codes.max(1, initial=0).astype(int) + 1
    for k in np.argsort(bins, kind="stable"):
        if groups and np.prod(groups[-1][1]) * bins[k] <= cells:
            features, sizes, code = groups.pop()
            groups.append(([*features, k], [*sizes, bins[k]], code * np.uint16(bins[k]) + codes[k]))
        else:
            groups.append(([k], [bins[k]], codes[k].astype(np.uint16)))
    return groups


def histograms(groups: list[tuple[list[int], list[int], np.ndarray]], rows: np.ndarray | slice, place: np.ndarray, weights: np.ndarray, nodes: int) -> np.ndarray:
    """Sums of each of ``weights`` per feature, node and bin; ``place`` is the node of each of ``rows``."""
    own = [weight[rows] for weight in weights]
    sums = np.zeros((len(own), sum(len(features) for features, *_ in groups), nodes, _BINS))
    for features, bins, code in groups:
        cells = int(np.prod(bins))
        at = place * cells + code[rows]
        for part, weight in zip(sums, own, strict=True):
            joint = np.bincount(at, weight, nodes * cells)
            for k, size in zip(reversed(features), reversed(bins), strict=True):
                joint = joint.reshape(nodes, -1, size)
                part[k, :, :size] = joint.sum(1)
                joint = joint.sum(2)
    return sums


def small_histograms(by_row: np.ndarray, rows: np.ndarray | slice, place: np.ndarray, weights: np.ndarray, nodes: int) -> np.ndarray:
    """As :func:`histograms`, for few rows of many features: one count over all features."""
    features = by_row.shape[1]
    at = (by_row[rows] + (np.arange(features) * nodes + place[:, None]) * _BINS).ravel()
    sums = [np.bincount(at, np.repeat(weight[rows], features), features * nodes * _BINS) for weight in weights]
    return np.reshape(sums, (len(weights), features, nodes, _BINS))


def send_down(at: np.ndarray, by_row: np.ndarray, features: np.ndarray, cells: np.ndarray, children: np.ndarray) -> None:
    """Replace the node of each row by the child it goes to, for a block of rows at a time that fits the processor's cache."""
    nodes, first_code = children << 32 | features << 8 | cells, np.arange(_ROUTED_ROWS) * by_row.shape[1]
    for start in range(0, len(at), _ROUTED_ROWS):
        block, codes = at[start : start + _ROUTED_ROWS], by_row[start : start + _ROUTED_ROWS].ravel()
        node = nodes[block]
        code = codes[first_code[: len(block)] + (node >> 8 & 0xFFFFFF)]
        np.add(node >> 32, code > (node & 0xFF), out=block)


def best_splits(sums: np.ndarray, min_weight: float):
    """(gain, feature, bin, sums left of it) of the best split of each node; gain 0 where none helps."""
    nodes = np.arange(sums.shape[2])
    left = sums.cumsum(3)
    left_g, left_h = left
    total_g, total_h = left_g[:1, :, -1:], left_h[:1, :, -1:]
    right_g, right_h = total_g - left_g, total_h - left_h
    gain = left_g**2 / (left_h + _L2) + right_g**2 / (right_h + _L2) - total_g**2 / (total_h + _L2)
    gain[(left_h < min_weight) | (right_h < min_weight)] = 0
    by_node = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
    best = by_node.argmax(1)
    feature, cell = np.divmod(best, _BINS)
    return by_node[nodes, best], feature, cell, left[:, feature, nodes, cell]


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, trees: int, depth: int, rate: float, min_weight: float) -> pd.DataFrame:
    """Nodes of all trees; the first row is a single leaf with the log odds of the target.

    Of two siblings only the smaller is summed; the other is what remains of the parent."""
    cuts = np.full((x.shape[1], _BINS), np.inf)
    codes = np.empty(x.shape[::-1], np.uint8)
    for column, own_cuts, code in zip(x.T, cuts, codes, strict=True):
        levels = np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1], method="lower"))
        own_cuts[: len(levels)] = levels
        code[:] = np.searchsorted(levels, column)
    single, joint = joint_codes(codes, 1), joint_codes(codes, _JOINT_CELLS)
    by_row = np.ascontiguousarray(codes.T)

    def count(rows: np.ndarray | slice, place: np.ndarray, weights: np.ndarray, nodes: int) -> np.ndarray:
        if len(place) * len(codes) <= _FEW_CODES and len(joint) > 3:
            return small_histograms(by_row, rows, place, weights, nodes)
        return histograms(joint if nodes * _JOINT_CELLS <= len(place) or nodes == 1 else single, rows, place, weights, nodes)

    start = np.log((w @ y + 0.5) / (w @ (1 - y) + 0.5))
    margin = np.full(len(y), start)
    parts, size = [([0], [0], [np.inf], [0], [start], [0.0])], 1
    for tree in range(1, trees + 1):
        p = 1 / (1 + np.exp(-margin))
        weights = np.stack([exact_sums(w * (y - p)), exact_sums(w * p * (1 - p))])
        # nodes are numbered within the tree; those of the level are the last ``nodes``
        at, grown, nodes, totals = np.zeros(len(y), int), [np.empty(0, int)] * 3 + [np.empty(0)], 1, weights.sum(1, keepdims=True)
        for level in range(depth + 1):
            first = len(grown[0])
            value = rate * totals[0] / (totals[1] + _L2)
            gain, feature, cell = np.zeros(nodes), np.zeros(nodes, int), np.full(nodes, _BINS - 1)
            if level < depth:
                if not level:
                    sums = count(slice(None), at, weights, 1)
                else:
                    pair = np.arange(nodes // 2)
                    smaller = np.bincount(at, minlength=first + nodes)[first:].reshape(-1, 2).argmin(1)
                    place = np.full(first + nodes, -1)
                    place[first + 2 * pair + smaller] = pair
                    place = place[at]
                    rows = np.flatnonzero(place >= 0)
                    own = count(rows, place[rows], weights, len(pair))
                    both = np.empty((*own.shape[:3], 2, _BINS))
                    both[:, :, pair, smaller] = own
                    both[:, :, pair, 1 - smaller] = sums - own
                    sums = both.reshape(*own.shape[:2], nodes, _BINS)
                gain, feature, cell, left = best_splits(sums, min_weight)
            split = gain > 1e-9
            cell = np.where(split, cell, _BINS - 1)
            child = np.where(split, first + nodes + 2 * (np.cumsum(split) - 1), first + np.arange(nodes))
            parts.append((np.full(nodes, tree), feature, np.where(split, cuts[feature, cell], np.inf), size + child, value, gain * split))
            grown = [np.append(*pair) for pair in zip(grown, (feature, cell, child, value), strict=True)]
            if not split.any():
                break
            features, cells, children, _ = grown
            send_down(at, by_row, features, cells, children)
            totals = np.stack([left, totals - left], 2)[:, split].reshape(2, -1)
            nodes, sums = 2 * int(split.sum()), sums[:, :, split]
        margin += grown[3][at]
        size += len(grown[0])
    columns = map(np.concatenate, zip(*parts, strict=True))
    return pd.DataFrame(dict(zip(("tree", "feature", "cut", "child", "value", "gain"), columns, strict=True))).rename_axis("node").reset_index()


@dataclass
class BoostedTreesModel:
    """Fitted trees; ``transform`` adds a ``probability`` vector like Spark ML's classifiers."""

    nodes: pd.DataFrame

    @property
    def n_trees(self) -> int:
        return int(self.nodes.tree.max())

    def importances(self, n_features: int) -> np.ndarray:
        """Total gain of each feature's splits."""
        return np.bincount(self.nodes.feature, self.nodes.gain, n_features)

    def score(self, x: np.ndarray) -> np.ndarray:
        feature, cut, child, value = (self.nodes[c].to_numpy() for c in ("feature", "cut", "child", "value"))
        values, first, margin = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x))
        for root in np.unique(self.nodes.tree, return_index=True)[1]:
            at, before = np.full(len(x), root), None
            while before is None or (at != before).any():
                before, at = at, child[at] + (values[first + feature[at]] > cut[at])
            margin += value[at]
        return 1 / (1 + np.exp(-margin))

    def transform(self, rows: DataFrame) -> DataFrame:
        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(features)) if len(features) else [], dtype=float)

        scored = rows.withColumn("_p", probability(vector_to_array("features")))
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTreesModel:
        return BoostedTreesModel(spark.read.parquet(path).orderBy("node").toPandas())


@dataclass(frozen=True)
class BoostedTrees:
    """Estimator over ``features``, ``label`` and ``weight``.

    All ``trees`` are grown on all given rows; beyond ``max_rows`` a seeded random
    sample of about that size is used, which bounds the memory of the task. Rows are
    sampled and ordered by a hash of their content, so the same rows give the same
    trees however they are ordered and partitioned.
    """

    trees: int
    depth: int
    rate: float
    weighted: bool = True
    seed: int = 42
    max_rows: int = 1_000_000
    min_weight: float = 5.0

    def fit(self, rows: DataFrame) -> BoostedTreesModel:
        share = min(1.0, self.max_rows / max(rows.count(), 1))
        weight = F.col("weight") if self.weighted else F.lit(1.0)
        data = rows.select(vector_to_array("features").alias("x"), "label", weight.alias("w"))
        data = data.withColumn("at", F.xxhash64("x", "label", "w", F.lit(self.seed)))
        if share < 1:
            data = data.where(F.pmod("at", F.lit(1 << 30)) < int(share * (1 << 30)))

        def grow_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [(np.stack(b.x), *(b[c].to_numpy() for c in ("label", "w", "at"))) for b in batches if len(b)]
            if parts:
                *data, at = (np.concatenate(p) for p in zip(*parts, strict=True))
                order = np.argsort(at)
                x, y, w = (values[order] for values in data)
                nodes = grow(x, y, w / w.mean(), self.trees, self.depth, self.rate, self.min_weight)
                yield nodes[["tree", "node", "feature", "cut", "child", "value", "gain"]]

        nodes = data.repartition(1).mapInPandas(grow_all, NODE_SCHEMA).toPandas()
        if nodes.empty:
            raise ValueError("no rows to fit boosted trees on")
        return BoostedTreesModel(nodes)
