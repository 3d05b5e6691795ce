"""Boosted regression trees on cells: rows that fall into the same bins of all features.

Trees of binned features cannot tell rows of one cell apart, and squared error needs only a
cell's count, sum and sum of squares. So one distributed pass shrinks a table of any size to its
cells, whose number is bounded by the bins, and many settings are then fitted side by side, one
task each, with the same trees that all rows would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels with a smaller share of the rows have a bin in common, so a column has at most 201 bins.
LEAST_SHARE = 0.005


@dataclass
class Bins:
    """Bins of numbers by upper edges (NULL first) and of levels ordered by their mean label."""
    edges: dict[str, list[float]]
    levels: dict[str, dict[str, int]]
    other: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return [*self.edges, *self.levels]

    def of(self, name: str) -> Column:
        """Bin of a row in column ``name``; missing, rare and unseen levels share one."""
        value = F.col(name)
        if name in self.edges:
            edges = F.array(*map(F.lit, self.edges[name])).cast("array<double>")
            return F.when(value.isNull() | F.isnan(value.cast("double")), 0).otherwise(F.size(F.filter(edges, lambda e: e < value)) + 1)
        other = F.lit(self.other[name])
        if not self.levels[name]:
            return other
        pairs = F.create_map(*[F.lit(x) for pair in self.levels[name].items() for x in pair])
        return F.coalesce(F.try_element_at(pairs, F.coalesce(value, F.lit(""))), other)


def fit_bins(df: DataFrame, numbers: dict[str, int], levels: Sequence[str], y: str) -> Bins:
    """Quantile bins of ``numbers`` (name: bins) and bins of ``levels`` columns, in the order of their mean ``y``."""
    shares = {c: F.percentile_approx(c, [i / n for i in range(1, n)], 10_000).alias(c) for c, n in numbers.items()}
    found = df.agg(F.count("*").alias("_n"), F.avg(y).alias("_mean"), *shares.values()).first()
    long = df.unpivot([y], list(levels), "column", "level").groupBy("column", "level").agg(F.count("*").alias("n"), F.avg(y).alias("mean"))
    common = long.where((F.col("n") >= LEAST_SHARE * found["_n"]) & (F.col("level").isNotNull())).collect()   # at most 1 / LEAST_SHARE a column
    ordered, other = {}, {}
    for c in levels:
        ranked = sorted((r["mean"], r["level"]) for r in common if r["column"] == c)
        place = sum(mean < found["_mean"] for mean, _ in ranked)
        ordered[c] = {level: i + (i >= place) for i, (_, level) in enumerate(ranked)}
        other[c] = place
    return Bins({c: sorted(set(found[c] or [])) for c in numbers}, ordered, other)


def cells(df: DataFrame, bins: Bins, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, sum and sum of squares of ``y`` per combination of bins (``x``) and ``by``."""
    return df.groupBy(*by, F.array(*map(bins.of, bins.columns)).alias("x")).agg(
        F.count("*").alias("n"), F.sum(y).alias("s"), F.sum(F.col(y) * F.col(y)).alias("ss"))


def _grow(X: np.ndarray, n: np.ndarray, residual: np.ndarray, depth: int, min_leaf: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """One tree on cells with ``n`` rows and residual sums. Returns splits (feature, last bin to the left) of a
    complete tree in level order (feature -1: all go left) and the value of each leaf."""
    node, splits, width = np.zeros(len(X), np.int64), [], int(X.max(initial=0)) + 1
    for level in range(depth):
        size, best, chosen = 1 << level, np.zeros(1 << level), [(-1, 0)] * (1 << level)
        count, total = np.bincount(node, n, size), np.bincount(node, residual, size)
        whole = np.divide(total * total, count, out=np.zeros(size), where=count > 0)
        for feature in range(X.shape[1]):
            at = node * width + X[:, feature]
            left_n = np.bincount(at, n, size * width).reshape(size, width).cumsum(axis=1)
            left_s = np.bincount(at, residual, size * width).reshape(size, width).cumsum(axis=1)
            right_n, right_s = count[:, None] - left_n, total[:, None] - left_s
            fits = (left_n >= max(min_leaf, 1)) & (right_n >= max(min_leaf, 1))
            gain = np.where(fits, left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1) - whole[:, None], 0.0)
            cut = gain.argmax(axis=1)
            for i in np.flatnonzero(gain[np.arange(size), cut] > best * (1 + 1e-9) + 1e-9):
                best[i], chosen[i] = gain[i, cut[i]], (feature, int(cut[i]))
        splits += chosen
        node = _descend(X, node, chosen)
    count, total = np.bincount(node, n, 1 << depth), np.bincount(node, residual, 1 << depth)
    return splits, np.divide(total, count, out=np.zeros(1 << depth), where=count > 0)


def _descend(X: np.ndarray, node: np.ndarray, chosen: Sequence[tuple[int, int]]) -> np.ndarray:
    """Nodes one level further down."""
    feature, cut = np.array(chosen, np.int64).T
    return node * 2 + ((feature[node] >= 0) & (X[np.arange(len(X)), feature[node]] > cut[node]))


def _leaves(X: np.ndarray, splits: Sequence[tuple[int, int]]) -> np.ndarray:
    node, at, size = np.zeros(len(X), np.int64), 0, 1
    while at < len(splits):
        node, at, size = _descend(X, node, splits[at:at + size]), at + size, size * 2
    return node


@dataclass
class BoostedTrees:
    """Sum of trees over bins; ``start`` is the mean label."""
    start: float
    rate: float
    trees: list[tuple[list[tuple[int, int]], np.ndarray]]

    def stages(self, X: np.ndarray, at: Sequence[int]) -> dict[int, np.ndarray]:
        """Predictions after each number of trees in ``at``, from one pass over the trees."""
        out, value = {}, np.full(len(X), self.start)
        for i, (splits, leaves) in enumerate(self.trees, 1):
            value = value + self.rate * leaves[_leaves(X, splits)]
            if i in at:
                out[i] = value
        return out


def boost(cell_rows: pd.DataFrame, n_trees: int, rate: float, depth: int, min_leaf: int) -> BoostedTrees:
    """Fit trees one after the other, each on what the ones before it leave over."""
    X, n, s = np.stack(cell_rows["x"].to_numpy()).astype(np.int64), cell_rows["n"].to_numpy(float), cell_rows["s"].to_numpy(float)
    start = s.sum() / n.sum()
    value, trees = np.full(len(X), start), []
    for _ in range(n_trees):
        splits, leaves = _grow(X, n, s - n * value, depth, min_leaf)
        value = value + rate * leaves[_leaves(X, splits)]
        trees.append((splits, leaves))
    return BoostedTrees(start, rate, trees)


def squared_errors(cell_rows: pd.DataFrame, predicted: np.ndarray) -> float:
    """Sum of squared errors over all rows of the cells."""
    n, s, ss = (cell_rows[c].to_numpy(float) for c in ("n", "s", "ss"))
    return float(np.sum(ss - 2 * predicted * s + n * predicted ** 2))
