"""Boosted trees on cells: against the same trees grown row by row, and the settings search on item sales."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators.boosting import boost, cells, fit_bins, squared_errors
from tablewright.plans import item_models, item_search


def row_by_row(X, y, n_trees, rate, depth, min_leaf):
    """Boosted trees on single rows, with every cut tried in turn; predictions for the same rows."""
    value = np.full(len(y), y.mean())

    def grow(rows, left):
        residual = y[rows] - value[rows]
        best = None
        if left:
            for f in range(X.shape[1]):
                for cut in np.unique(X[rows, f])[:-1]:
                    low = X[rows, f] <= cut
                    if min(low.sum(), (~low).sum()) >= min_leaf:
                        gain = residual[low].sum() ** 2 / low.sum() + residual[~low].sum() ** 2 / (~low).sum()
                        if best is None or gain > best[0] * (1 + 1e-9):
                            best = gain, rows[low], rows[~low]
        if best is None:
            step[rows] = residual.mean()
        else:
            grow(best[1], left - 1)
            grow(best[2], left - 1)

    for _ in range(n_trees):
        step = np.zeros(len(y))
        grow(np.arange(len(y)), depth)
        value = value + rate * step
    return value


def test_cells_give_the_trees_of_all_rows_and_stages_those_of_shorter_fits(spark):
    rng = np.random.default_rng(1)
    n = 400
    rows = pd.DataFrame({"a": rng.integers(0, 12, n).astype(float), "b": rng.integers(0, 5, n).astype(float), "lv": rng.choice(list("uvwx"), n)})
    rows["y"] = rows["a"] * 3 + (rows["lv"] == "u") * 20 + rng.normal(size=n)
    df = spark.createDataFrame(rows)
    bins = fit_bins(df, {"a": 20, "b": 20}, ["lv"], "y")
    table = cells(df, bins, "y").toPandas()
    assert table["n"].sum() == n and len(table) < n
    model = boost(table, 12, 0.3, 3, 10)
    per_row = df.select("y", F.array(*map(bins.of, bins.columns)).alias("x")).toPandas()
    X = np.stack(per_row["x"].to_numpy()).astype(int)
    stages = model.stages(X, (5, 12))
    for trees, predicted in stages.items():
        assert np.allclose(predicted, row_by_row(X, per_row["y"].to_numpy(), trees, 0.3, 3, 10))
        shorter = boost(table, trees, 0.3, 3, 10)
        assert np.array_equal(shorter.stages(X, (trees,))[trees], predicted)
    cell_x = np.stack(table["x"].to_numpy()).astype(int)
    assert np.isclose(squared_errors(table, model.stages(cell_x, (12,))[12]), np.sum((per_row["y"] - stages[12]) ** 2))


def test_missing_and_unseen_values_have_a_bin(spark):
    df = spark.createDataFrame([(1.0, "a", 1.0), (None, None, 5.0), (2.0, "b", 9.0)], "v double, lv string, y double")
    bins = fit_bins(df, {"v": 4}, ["lv"], "y")
    new = spark.createDataFrame([(None, "never seen"), (float("nan"), None), (99.0, "a"), (-1.0, "b")], "v double, lv string")
    got = [tuple(r) for r in new.select(*map(bins.of, bins.columns)).collect()]
    assert got[0] == got[1] and got[0][0] == 0 and {got[2][1], got[3][1]}.isdisjoint({got[0][1]})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_settings_search(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = item_search.item_sales_boosting_grid_search(spark, root).toPandas()
    assert len(found) == 81 and found["best"].sum() == 1 and not found.duplicated(["min_leaf", "n_trees", "learning_rate", "max_depth"]).any()
    labelled = item_search._features(item_models.items(spark, root)).where("split = 'train' AND y IS NOT NULL")
    means = []
    for repeat in range(1, 6):
        drawn = labelled.withColumn("held", item_search.unit_hash(F.concat(item_search.row_key(), F.lit(f"|{repeat}"))) < 0.25)
        rows = drawn.select("held", "y").toPandas()
        means.append(((rows.y[rows.held] - rows.y[~rows.held].mean()) ** 2).mean())
    assert found["rmse"].min() < np.sqrt(np.mean(means))
