"""Classification trees on cells of binned rows, cut back by cost-complexity pruning.

A cell holds the rows that share the bins of all features: ``x``, ``n`` rows, ``s`` of them of
class 1. Trees grown on cells equal trees grown on the binned rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    """A node with its class counts; inner nodes send the bins in ``left_bins`` of ``feature`` to the left."""
    n: float
    s: float
    feature: int = -1
    left_bins: frozenset[int] = frozenset()
    children: list[Node] = field(default_factory=list)
    #: Smallest penalty per leaf, as a share of all rows, at which this node has become a leaf.
    cut_at: float = 0.0

    @property
    def errors(self) -> int:
        return int(min(self.s, self.n - self.s))

    @property
    def prediction(self) -> int:
        return int(2 * self.s > self.n)


def grow_tree(X: np.ndarray, n: np.ndarray, s: np.ndarray, categorical: Sequence[int], min_split: int = 20, min_leaf: int = 7) -> Node:
    """Grow a tree by the largest fall of Gini impurity; nodes under ``min_split`` rows stay leaves.

    Bins of ``categorical`` features have no order: at each node they are lined up by their share of class 1, which
    finds the best two groups. Bins that a node has not seen go to its larger side.
    """
    width = int(X.max(initial=0)) + 1
    root = Node(float(n.sum()), float(s.sum()))
    open_nodes = [(root, np.arange(len(X)))]
    while open_nodes:
        node, at = open_nodes.pop()
        if node.n < min_split or not node.errors:
            continue
        best = node.s ** 2 / node.n + (node.n - node.s) ** 2 / node.n + 1e-9
        for feature in range(X.shape[1]):
            count, ones = np.bincount(X[at, feature], n[at], width), np.bincount(X[at, feature], s[at], width)
            bins = np.flatnonzero(count)
            if feature in categorical:
                bins = bins[np.argsort(ones[bins] / count[bins], kind="stable")]
            left, left_s = count[bins].cumsum()[:-1], ones[bins].cumsum()[:-1]
            right, right_s = node.n - left, node.s - left_s
            score = np.where((left >= min_leaf) & (right >= min_leaf),
                             (left_s ** 2 + (left - left_s) ** 2) / left + (right_s ** 2 + (right - right_s) ** 2) / np.maximum(right, 1), 0.0)
            if len(score) and score.max() > best:
                i = int(score.argmax())
                best, node.feature, seen = score[i], feature, frozenset(bins.tolist())
                chosen = frozenset(bins[:i + 1].tolist())
                if feature in categorical:
                    node.left_bins = chosen | (frozenset(range(width)) - seen if left[i] > right[i] else frozenset())
                else:
                    node.left_bins = frozenset(range(int(bins[i]) + 1))
        if node.feature >= 0:
            goes_left = np.isin(X[at, node.feature], list(node.left_bins))
            for part in (at[goes_left], at[~goes_left]):
                node.children.append(Node(float(n[part].sum()), float(s[part].sum())))
                open_nodes.append((node.children[-1], part))
    return root


def prune(root: Node) -> list[tuple[int, int, float]]:
    """Cut the tree back link by link, weakest first; note in each node when that happens.

    Returns (leaves, errors, alpha) for each tree of the nested sequence, from alpha 0 to the root alone.
    """
    parent, order = {id(root): None}, [root]
    for node in order:
        for child in node.children:
            parent[id(child)] = node
            order.append(child)
    leaves, errors = {}, {}
    for node in reversed(order):
        leaves[id(node)] = sum(leaves[id(c)] for c in node.children) or 1
        errors[id(node)] = sum(errors[id(c)] for c in node.children) if node.children else node.errors
        node.cut_at = math.inf if node.children else 0.0
    strength = lambda node: (node.errors - errors[id(node)]) / (leaves[id(node)] - 1)
    links = [(strength(node), i, node) for i, node in enumerate(order) if node.children]
    heapq.heapify(links)
    position = {id(node): i for i, node in enumerate(order)}
    collapsed, sequence, alpha = set(), [], 0.0
    while links:
        g, i, node = heapq.heappop(links)
        if id(node) in collapsed or g != strength(node):
            continue
        if g / root.n > alpha:
            sequence.append((leaves[id(root)], errors[id(root)], alpha))
            alpha = g / root.n
        node.cut_at = alpha
        below = list(node.children)
        while below:
            inner = below.pop()
            if inner.children and id(inner) not in collapsed:
                collapsed.add(id(inner))
                below += inner.children
        collapsed.add(id(node))
        fewer, more = leaves[id(node)] - 1, node.errors - errors[id(node)]
        while node:
            leaves[id(node)] -= fewer
            errors[id(node)] += more
            if id(node) not in collapsed:
                heapq.heappush(links, (strength(node), position[id(node)], node))
            node = parent[id(node)]
    return [*sequence, (leaves[id(root)], errors[id(root)], alpha)]


def accuracy_by_alpha(root: Node, X: np.ndarray, n: np.ndarray, s: np.ndarray, alphas: Sequence[float]) -> np.ndarray:
    """Share of the cells' rows that a pruned tree classifies right when cut at each of ``alphas`` (ascending)."""
    steps, open_nodes = np.zeros(len(alphas) + 1), [(root, np.arange(len(X)), math.inf)]
    while open_nodes:
        node, at, above = open_nodes.pop()
        # The node is a leaf of the trees cut from its own alpha up to that of the first node above it.
        first, last = np.searchsorted(alphas, [node.cut_at, above])
        if first < last:
            right = s[at].sum() if node.prediction else (n[at] - s[at]).sum()
            steps[first] += right
            steps[last] -= right
        if node.children:
            goes_left = np.isin(X[at, node.feature], list(node.left_bins))
            for child, part in zip(node.children, (at[goes_left], at[~goes_left])):
                open_nodes.append((child, part, min(above, node.cut_at)))
    return steps.cumsum()[:-1] / n.sum()


def leaf_rules(root: Node, alpha: float) -> Iterator[tuple[list[tuple[int, frozenset[int], bool]], Node]]:
    """Conditions (feature, bins, whether the row's bin is among them) and node of each leaf of the tree cut at ``alpha``."""
    open_nodes = [([], root)]
    while open_nodes:
        path, node = open_nodes.pop()
        if node.cut_at <= alpha:
            yield path, node
        else:
            left, right = node.children
            open_nodes.append(([*path, (node.feature, node.left_bins, False)], right))
            open_nodes.append(([*path, (node.feature, node.left_bins, True)], left))


def classify(root: Node, X: np.ndarray, alpha: float) -> np.ndarray:
    """Class of each row of bins by the tree cut at ``alpha``."""
    out, open_nodes = np.zeros(len(X), np.int64), [(root, np.arange(len(X)))]
    while open_nodes:
        node, at = open_nodes.pop()
        if node.cut_at <= alpha:
            out[at] = node.prediction
        else:
            goes_left = np.isin(X[at, node.feature], list(node.left_bins))
            open_nodes += zip(node.children, (at[goes_left], at[~goes_left]))
    return out
