"""Jobs run on tiny tables written by the tests (made-up rows), compared with plain
Python / NumPy versions of their definitions."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tablewright.operators.images import conv_relu_pool, crop, gray_values, shifted
from tablewright.operators.learn import tree_rules
from tablewright.operators.linalg import least_squares_map, principal_components
from tablewright.plans import images as image_plans


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _image_rows():
    rng = np.random.default_rng(2)
    imgs = []
    for i in range(4):
        a = rng.integers(0, 256, size=(5, 6, 3), dtype=np.uint8)
        imgs.append((100 + i, "signs", "train", f"signs/train/{i % 2}/x{i}.png", str(i % 2), 5, 6, 3, a.tobytes()))
    imgs.append((200, "signs", "train", "signs/train/1/bad.png", "1", 5, 6, 3, b"\x01\x02"))  # truncated blob
    g = rng.integers(0, 256, size=(8, 8, 1), dtype=np.uint8)
    imgs.append((300, "faces", "train", "faces/images/p1/f.jpg", "p1", 8, 8, 1, g.tobytes()))
    return imgs


IMAGE_SCHEMA = ("image_id long, collection string, split string, path string, label string, height int, "
                "width int, channels int, pixels binary")


def test_image_jobs_match_numpy(spark):
    folder = tempfile.mkdtemp(prefix="tw-img-")
    rows = _image_rows()
    _write(spark, folder, "images", [(*r, None) for r in rows], IMAGE_SCHEMA + ", captured_at timestamp")
    _write(spark, folder, "face_boxes", [(300, 0, 6, 5, 4, 4), (300, 1, -2, -2, 3, 3)],
           "image_id long, box_no int, x int, y int, w int, h int")
    valid = [r for r in rows if len(r[8]) == r[5] * r[6] * r[7]]
    arrays = {r[0]: np.frombuffer(r[8], dtype=np.uint8).reshape(r[5], r[6], r[7]) for r in valid}

    gray = {r["image_id"]: r["gray"] for r in image_plans.image_grayscale_flatten(spark, folder).collect()}
    assert set(gray) == set(arrays)
    for k, a in arrays.items():
        assert np.allclose(gray[k], gray_values(a))

    stats = {(r["collection"], r["channel"]): r for r in image_plans.image_channel_statistics(spark, folder).collect()}
    signs = np.stack([arrays[k] for k in arrays if k < 300]).astype(np.float64) / 255.0
    for ch in range(3):
        assert stats[("signs", ch)]["mean"] == pytest.approx(signs[..., ch].mean())
        assert stats[("signs", ch)]["std"] == pytest.approx(signs[..., ch].std())
        assert stats[("signs", ch)]["n_values"] == signs[..., ch].size

    norm = {r["image_id"]: r["values"] for r in image_plans.image_normalization(spark, folder).collect()}
    mean, std = signs.mean(axis=(0, 1, 2)), signs.std(axis=(0, 1, 2))
    want = np.transpose((arrays[100] / 255.0 - mean) / std, (2, 0, 1)).ravel()
    assert np.allclose(norm[100], want)

    aug = {(r["image_id"], r["copy"]): r["pixels"] for r in image_plans.image_augmentation(spark, folder).collect()}
    assert (200, 0) not in aug and len(aug) == 12
    assert bytes(aug[(101, 1)]) == arrays[101][:, ::-1].tobytes()
    assert bytes(aug[(101, 0)]) == arrays[101].tobytes()

    crops = {r["box_no"]: r for r in image_plans.face_crops(spark, folder).collect()}
    assert crops[0]["crop_width"] == 2 and crops[0]["crop_height"] == 3
    assert bytes(crops[0]["pixels"]) == arrays[300][5:8, 6:8].tobytes()
    assert crops[1]["crop_width"] == 1 and crops[1]["n_boxes"] == 2 and not crops[1]["for_training"]


def test_pixel_kernels():
    a = np.arange(2 * 3 * 1, dtype=np.uint8).reshape(2, 3, 1)
    assert shifted(a, 1, 0)[:, 0].sum() == 0 and (shifted(a, 1, 0)[:, 1:] == a[:, :2]).all()
    assert (shifted(a, -1, 1)[1, :2] == a[0, 1:]).all() and shifted(a, 5, 0).sum() == 0
    assert crop(a, -1, 0, 2, 5).shape == (2, 1, 1)
    img = np.zeros((6, 6, 1), dtype=np.uint8)
    img[:, 5:] = 255
    feats = conv_relu_pool(img, np.array([[[-1, 0, 1], [-1, 0, 1], [-1, 0, 1]]], dtype=float))
    assert feats.max() == pytest.approx(3.0) and feats.min() == 0.0


def test_least_squares_and_components_recover_planted_structure(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(400, 5))
    R = np.linalg.qr(rng.normal(size=(5, 5)))[0]
    Y = X @ R
    df = spark.createDataFrame([([float(v) for v in a], [float(v) for v in b]) for a, b in zip(X, Y)],
                               "x array<double>, y array<double>")
    assert np.allclose(least_squares_map(df, "x", "y"), R, atol=1e-8)
    mean, comps, vals = principal_components(df, "x", 2)
    cov = np.cov(X, rowvar=False)
    ev = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(vals, ev[:2]) and np.allclose(mean, X.mean(axis=0))
    assert np.allclose(comps.T @ comps, np.eye(2), atol=1e-10)


def test_tree_rules_agree_with_leaves(spark):
    rng = np.random.default_rng(1)
    rows = [(float(a), float(b), float(a + b > 1)) for a, b in rng.random((200, 2))]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double, y double"))
    model = DecisionTreeClassifier(labelCol="y", maxDepth=3, leafCol="leaf").fit(df)
    rules = {leaf: pred for leaf, _, pred in tree_rules(model.toDebugString)}
    assert len(rules) == model.numNodes - (model.numNodes - 1) // 2
    for r in model.transform(df).select("leaf", "prediction").collect():
        assert rules[int(r["leaf"])] == r["prediction"]
