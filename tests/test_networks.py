"""Layered networks against plain loops, training against numeric gradients, and hand signs."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tablewright.operators.networks import (Layer, class_probabilities, fit_dense_classifier, forward, load_network, save_network,
                                            softmax)
from tablewright.plans.image_networks import hand_sign_classification


def plain_forward(layers, image):
    """One image through the network, sum by sum."""
    for layer in layers:
        if layer.kind == "conv":
            units, channels, k, _ = layer.weights.shape
            _, h, w = image.shape
            out = np.zeros((units, h, w))
            for u in range(units):
                for r in range(h):
                    for c in range(w):
                        for i in range(k):
                            for j in range(k):
                                y, x = r + i - k // 2, c + j - k // 2
                                if 0 <= y < h and 0 <= x < w:
                                    out[u, r, c] += image[:, y, x] @ layer.weights[u, :, i, j]
                out[u] += layer.bias[u]
        else:
            out = np.array([image.ravel() @ w + b for w, b in zip(layer.weights, layer.bias)])
        image = np.maximum(out, 0) if layer.relu else out
        if layer.pool:
            image = np.array([[[image[u, 2 * r:2 * r + 2, 2 * c:2 * c + 2].max() for c in range(image.shape[2] // 2)]
                               for r in range(image.shape[1] // 2)] for u in range(image.shape[0])])
    return image


def test_saved_network_scores_like_plain_loops(spark, tmp_path):
    rng = np.random.default_rng(3)
    layers = [Layer("conv", rng.normal(size=(4, 3, 3, 3)), rng.normal(size=4)), Layer("conv", rng.normal(size=(12, 4, 3, 3)), rng.normal(size=12), pool=True),
              Layer("dense", rng.normal(size=(5, 12 * 9)), rng.normal(size=5), relu=False)]
    images = rng.normal(size=(40, 3, 6, 6))
    save_network(spark, layers, str(tmp_path / "network"))
    loaded = load_network(spark, str(tmp_path / "network"))
    want = softmax(np.array([plain_forward(layers, image) for image in images]))
    assert np.allclose(softmax(forward(loaded, images)), want)
    df = spark.createDataFrame([(i, x.ravel().tolist()) for i, x in enumerate(images)], "id int, v array<double>")
    got = df.select("id", class_probabilities(spark, loaded, "v", [3, 6, 6]).alias("p")).orderBy("id").collect()
    assert np.allclose([r.p for r in got], want)


def test_training_takes_adam_steps_on_the_mean_cross_entropy(spark):
    rng = np.random.default_rng(5)
    X, y, held = rng.integers(0, 256, (30, 6)), rng.integers(0, 3, 30), rng.random(30) < 0.3
    df = spark.createDataFrame([(bytes(x.tolist()), int(t), bool(h)) for x, t, h in zip(X, y, held)], "pixels binary, target int, held boolean")
    start, _ = fit_dense_classifier(df, "pixels", "target", "held", 3, hidden=4, epochs=1, rate=0.01)
    after, history = fit_dense_classifier(df.where("NOT held"), "pixels", "target", "held", 3, hidden=4, epochs=2, rate=0.01)
    loss = lambda layers, rows: -np.mean(np.log(softmax(forward(layers, X[rows] / 255))[np.arange(rows.sum()), y[rows]]))
    assert np.isclose(history[0][2], loss(start, ~held)) and np.isclose(history[1][2], loss(after, ~held)) and history[1][2] < history[0][2]
    # Adam's first step moves each weight by the rate against the sign of its slope.
    moved = after[0].weights - start[0].weights
    for unit, column in np.argwhere(np.abs(moved) > 1e-6)[:8]:
        slope = []
        for sign in (1, -1):
            shifted = Layer("dense", start[0].weights.copy(), start[0].bias)
            shifted.weights[unit, column] += sign * 1e-5
            slope.append(loss([shifted, start[1]], ~held))
        assert np.isclose(moved[unit, column], -0.01 * np.sign(slope[0] - slope[1]), rtol=1e-3)


def test_hand_signs_are_told_apart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = hand_sign_classification(spark, root)
    labels = spark.read.parquet(f"{root}/images.parquet").where("collection = 'signs' AND split = 'test'").select("image_id", "label")
    rows = found.join(labels, "image_id").toPandas()
    assert len(rows) == labels.count() and rows["probability"].between(1 / 6, 1).all()
    known = rows[rows["label"].notna()]
    commonest = known["label"].value_counts(normalize=True).max()
    assert (known["label"] == known["predicted"]).mean() >= max(0.775, commonest)


def test_no_train_signs_leave_predictions_empty(spark, tmp_path):
    images = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "images.parquet"))
    images.where(F.col("split") == "test").write.parquet(str(tmp_path / "images.parquet"))
    rows = hand_sign_classification(spark, str(tmp_path)).collect()
    assert rows and all(r.predicted is None and r.probability is None for r in rows)
