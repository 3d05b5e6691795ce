"""Cost-complexity pruning against all subtrees of small trees, and the pruned survival tree."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tablewright.operators.pruning import accuracy_by_alpha, classify, grow_tree, leaf_rules, prune
from tablewright.plans.survival_tree import survival_tree_pruning


def subtrees(node) -> set[tuple[int, int]]:
    """(leaves, errors) of every way to cut a tree back."""
    found = {(1, node.errors)}
    if node.children:
        left, right = map(subtrees, node.children)
        found |= {(a + c, b + d) for a, b in left for c, d in right}
    return found


def made_up_cells(seed: int):
    rng = np.random.default_rng(seed)
    X = np.unique(rng.integers(0, 5, (40, 3)), axis=0)
    n = rng.integers(1, 30, len(X)).astype(float)
    return X, n, np.floor(n * rng.random(len(X)) ** (1 + (X[:, 0] > 2) * 3))


@pytest.mark.parametrize("seed", range(8))
def test_sequence_equals_search_over_all_subtrees(seed):
    X, n, s = made_up_cells(seed)
    tree = grow_tree(X, n, s, [2], min_split=20, min_leaf=40)
    sequence, every = prune(tree), subtrees(tree)
    total, alphas = n.sum(), [alpha for *_, alpha in sequence]
    assert alphas[0] == 0 and all(a < b for a, b in zip(alphas, alphas[1:]))
    assert sequence[-1][:2] == (1, min(s.sum(), total - s.sum()))
    for (leaves, errors, alpha), following in zip(sequence, [*alphas[1:], alphas[-1] + 1]):
        inside = (alpha + following) / 2   # between two steps the least cost has one smallest tree
        assert (leaves, errors) == min(every, key=lambda t: (round(t[1] / total + inside * t[0], 12), t[0]))
        assert np.isclose(accuracy_by_alpha(tree, X, n, s, [alpha])[0], 1 - errors / total)
        said = classify(tree, X, alpha)
        assert np.where(said == 1, n - s, s).sum() == errors
        assert sum(1 for _ in leaf_rules(tree, alpha)) == leaves
    assert np.allclose(accuracy_by_alpha(tree, X, n, s, alphas), [1 - errors / total for _, errors, _ in sequence])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.001"])
def test_survival_tree(spark, folder):
    rows = survival_tree_pruning(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).toPandas()
    train = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "passengers.parquet")).where(
        "split = 'train' AND survived IS NOT NULL").toPandas()
    n, rarer = len(train), min(train.survived.sum(), (train.survived == 0).sum())
    assert rows["best"].sum() == 1 and rows["alpha"].is_monotonic_increasing and rows.iloc[-1]["errors"] == rarer
    steps = rows.diff().iloc[1:]
    assert np.allclose(steps["errors"].astype(float) / (-n * steps["leaves"].astype(float)), rows["alpha"].iloc[1:])
    if n >= 400:
        assert rows.loc[rows["best"], "cv_accuracy"].item() > 1 - rarer / n
