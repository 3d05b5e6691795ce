"""Tables that models are trained on, and the regressor comparison."""

from __future__ import annotations

import math
import re

import numpy as np

from tablewright.operators.images import rotated_by
from tablewright.plans import images, item_models


def test_rotation_and_crop(spark, sf001):
    img = np.arange(75).reshape(5, 5, 3)
    assert np.array_equal(rotated_by(img, 0), img)
    assert np.allclose(rotated_by(img, 90), np.rot90(img, -1)) or np.allclose(rotated_by(img, 90), np.rot90(img))
    rows = images.image_rotation_and_crop(spark, sf001).collect()
    sizes = {r["image_id"]: r["n"] for r in images.images(spark, sf001).selectExpr("image_id", "octet_length(pixels) n").collect()}
    assert {r["transform"] for r in rows} == {"rotate", "crop"}
    assert all(len(r["pixels"]) == sizes[r["image_id"]] and 0 <= min(r["pixels"]) <= max(r["pixels"]) <= 255 for r in rows)


def test_regressors_beat_the_mean(spark, sf001):
    rows = {r["model"]: r for r in item_models.item_sales_model_leaderboard(spark, sf001).collect()}
    assert set(rows) == {"mean", "linear", "ridge", "lasso", "margin", "tree", "forest", "boosted"}
    assert all(rows[m]["test_rmse"] < rows["mean"]["test_rmse"] for m in ("linear", "ridge", "lasso", "margin", "forest", "boosted"))
    assert [r["rank"] for r in sorted(rows.values(), key=lambda r: r["test_rmse"])] == list(range(1, 9))
