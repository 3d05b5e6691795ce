"""Lasso path by its optimality conditions, and components of long vectors against a full decomposition."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tablewright.operators.linalg import lasso, leading_components
from tablewright.plans.images import image_principal_components
from tablewright.plans.item_lasso import item_sales_lasso_path
from tablewright.plans.items import clean_items, items


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lasso_path_meets_the_optimality_conditions(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = item_sales_lasso_path(spark, root).toPandas().pivot(index="k", columns="feature", values="coefficient")
    alphas = item_sales_lasso_path(spark, root).toPandas().groupby("k")["alpha"].first()
    rows = clean_items(items(spark, root)).where("split = 'train' AND item_outlet_sales IS NOT NULL").toPandas()
    rows["item_weight"] = rows["item_weight"].fillna(rows["item_weight"].mean())
    X = np.column_stack([(rows[f.split("=")[0]] == f.split("=")[1]).astype(float) if "=" in f else rows[f].astype(float) for f in found.columns])
    X = (X - X.min(axis=0)) / np.maximum(X.max(axis=0) - X.min(axis=0), 1e-300)
    y = rows["item_outlet_sales"].to_numpy(float)
    assert len(found) == 30 and np.isclose(alphas[1] * 10 ** 0.1, np.abs((X - X.mean(axis=0)).T @ (y - y.mean())).max() / len(y))
    for k, b in zip(found.index, found.to_numpy()):
        residual = y - y.mean() - (X - X.mean(axis=0)) @ b
        slope = np.abs(X.T @ residual) / len(y)
        assert np.allclose(slope[b != 0], alphas[k], rtol=1e-6) and (slope <= alphas[k] * (1 + 1e-6)).all()


def test_lasso_without_penalty_is_least_squares():
    rng = np.random.default_rng(1)
    X, y = rng.normal(size=(50, 4)), rng.normal(size=50)
    X[:, 3] = 0
    b = lasso(X.T @ X / 50, X.T @ y / 50, 1e-12)
    assert b[3] == 0 and np.allclose(b[:3], np.linalg.lstsq(X[:, :3], y, rcond=None)[0])


@pytest.mark.parametrize("n,d", [(300, 40), (9, 500), (2, 30)])
def test_components_equal_full_decomposition(spark, n, d):
    rng = np.random.default_rng(n)
    X = np.clip(rng.normal(120, 20, (n, d)) + rng.normal(size=(n, 3)) @ rng.normal(0, 8, (3, d)), 0, 255).astype(np.uint8)
    df = spark.createDataFrame([(x.tobytes(),) for x in X] + [(None,)], "v binary")
    mean, vectors, values, variance = leading_components(df, "v", k=2, block=4)
    cov = np.cov(X / 255.0, rowvar=False)
    want, axes = np.linalg.eigh(cov)
    assert np.allclose(mean, X.mean(axis=0) / 255) and np.isclose(variance, np.trace(cov))
    assert np.allclose(values, want[::-1][:2], atol=1e-12)
    for j in range(min(2, n - 1)):
        axis = axes[:, -1 - j]
        assert np.allclose(vectors[:, j], axis * np.sign(axis[np.abs(axis).argmax()]), atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.001"])
def test_image_scores_have_the_components_variances(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = image_principal_components(spark, root)
    split = spark.read.parquet(f"{root}/images.parquet").select("image_id", "split")
    train = found.join(split, "image_id").where("split = 'train'").toPandas()
    scores = train[["pc1", "pc2"]].to_numpy()
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(np.cov(scores, rowvar=False), np.diag(train[["explained_1", "explained_2"]].iloc[0]), rtol=1e-6, atol=1e-8)
