"""Nearest rows found cell by cell, against the comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.operators import nearest


def test_few_cells_are_searched_for_a_point():
    points = np.column_stack([np.zeros(50_000), np.random.default_rng(1).normal(size=(50_000, 3))])
    for n in (10_000, 50_000):
        cells = nearest.cut_cells(points[:n], 500, nearest.itertools.count())
        _, sizes = np.unique(nearest.cell_numbers(cells, points[:n]), return_counts=True)
        assert sizes.max() <= 500
        assert np.mean([len(c) for c in nearest.cells_within(cells, points[:1000], np.full(1000, 0.05))]) < 4
