"""Readers, schema normalisation, vector expressions and user-callable wrappers on small
made-up inputs."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.functions.features import annuity_instalment, flat_rate_instalment
from tablewright.functions.vectors import cosine, gaussian_noise_vector
from tablewright.operators.callables import apply_groups, make_scorer, map_column
from tablewright.operators.relational import normalize_schema
from tablewright.operators.vectors import embedding_table
from tablewright.sources.readers import read_corpus, read_embeddings, read_images, read_word_pairs


def _file(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_text_readers(spark):
    folder = tempfile.mkdtemp(prefix="tw-read-")
    pairs = _file(folder, "pairs.txt", "cat chat\ndog chien\nbroken\na b c\n")
    assert sorted(tuple(r) for r in read_word_pairs(spark, pairs).collect()) == [("cat", "chat"), ("dog", "chien")]
    emb = _file(folder, "emb.txt", "cat 0.1 0.2 0.3\ndog 1 2 x\n")
    rows = {r["word"]: r["vector"] for r in read_embeddings(spark, emb).collect()}
    assert rows["cat"] == pytest.approx([0.1, 0.2, 0.3]) and rows["dog"][2] is None
    corpus = _file(folder, "c.txt", "first line\nsecond line\n")
    docs = read_corpus(spark, corpus).collect()
    assert sorted(r["text"] for r in docs) == ["first line", "second line"] and len({r["doc_id"] for r in docs}) == 2


def test_read_images_labels_by_folder(spark):
    root = tempfile.mkdtemp(prefix="tw-imgdir-")
    for cls in ["dog", "cat"]:
        os.makedirs(os.path.join(root, cls))
        with open(os.path.join(root, cls, "a.png"), "wb") as f:
            f.write(b"\x00\x01")
    rows = {r["class_name"]: r["class_index"] for r in read_images(spark, root).collect()}
    assert rows == {"cat": 0, "dog": 1}


def test_normalize_schema_and_instalments(spark):
    df = spark.createDataFrame([("9.8", 100.0, 360.0), ("x", None, 12.0)], "Amount string, P double, N double")
    out = normalize_schema(df, {"amount": "double"}).collect()
    assert out[0]["amount"] == 9.8 and out[1]["amount"] is None
    r = 0.0835 / 12
    got = df.select(annuity_instalment("P", "N", 0.0835).alias("a"), flat_rate_instalment("P", "N", 0.0835).alias("b")).collect()
    assert got[0]["a"] == pytest.approx(100 * r * (1 + r) ** 360 / ((1 + r) ** 360 - 1))
    assert got[0]["b"] == pytest.approx(100 * 0.0835 * 1.0835 ** 360 / (1 + 0.0835 ** 359))
    assert got[1]["a"] is None


def test_vectors_and_embedding_table(spark):
    df = spark.createDataFrame([([1.0, 0.0], [1.0, 1.0]), ([0.0, 0.0], [1.0, 2.0])], "a array<double>, b array<double>")
    cs = [r["c"] for r in df.select(cosine("a", "b").alias("c")).collect()]
    assert cs[0] == pytest.approx(1 / math.sqrt(2)) and cs[1] == 0.0
    noise = np.array([r["v"] for r in spark.range(4000).select(gaussian_noise_vector("id", 3, 0.6).alias("v")).collect()])
    assert noise.std() == pytest.approx(0.6, rel=0.05) and abs(noise.mean()) < 0.03
    vocab = spark.createDataFrame([(2, "cat"), (3, "zzz")], "id int, token string")
    vectors = spark.createDataFrame([("cat", [0.5, 0.5, 0.5])], "word string, vector array<float>")
    table, covered = embedding_table(vocab, vectors, 3)
    rows = {r["token"]: r for r in table.collect()}
    assert covered == 1 and rows["cat"]["vector"] == [0.5, 0.5, 0.5] and not rows["zzz"]["pretrained"]
    assert rows["zzz"]["vector"] == table.where("token = 'zzz'").first()["vector"]


def test_callable_wrappers(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 3.0, 0.0), ("b", 5.0, 1.0)], "g string, x double, label double")
    doubled = map_column(df, "x", lambda s: s * 2, "double", "x2").collect()
    assert [r["x2"] for r in doubled] == [2.0, 6.0, 10.0]
    means = apply_groups(df, ["g"], lambda p: pd.DataFrame({"g": [p["g"].iloc[0]], "m": [p["x"].mean()]}),
                         "g string, m double").collect()
    assert {r["g"]: r["m"] for r in means} == {"a": 2.0, "b": 5.0}
    scorer = make_scorer(lambda y, p: F.avg((y == p).cast("double")), label="label", prediction="label")
    assert scorer.evaluate(df) == 1.0 and scorer.isLargerBetter()


def test_cross_validate_matches_manual_folds(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from tablewright.operators.learn import cross_validate

    rng = np.random.default_rng(3)
    rows = [(float(x), float(2 * x + rng.normal()), i % 4) for i, x in enumerate(rng.normal(size=200))]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, label double, fold int"))
    ev = RegressionEvaluator(metricName="rmse")
    out = {r["fold"]: r for r in cross_validate(df, LinearRegression(), ev).collect()}
    for f in range(4):
        tr = [r for r in rows if r[2] != f]
        te = [r for r in rows if r[2] == f]
        slope, icpt = np.polyfit([r[0] for r in tr], [r[1] for r in tr], 1)
        want = math.sqrt(np.mean([(r[1] - slope * r[0] - icpt) ** 2 for r in te]))
        assert out[str(f)]["test_score"] == pytest.approx(want, rel=1e-6)
    assert out["mean"]["test_score"] == pytest.approx(np.mean([out[str(f)]["test_score"] for f in range(4)]))


def test_relational_helpers_and_rules(spark):
    from tablewright.functions.features import apply_rules, contains_flag, prefix
    from tablewright.operators.relational import (attach_labels, compare_levels, group_summary, sort_rows,
                                                  unstack_splits)

    df = spark.createDataFrame([(1, "a", "train", "C85 C86"), (2, "b", "test", "E7"), (3, "a", "test", None)],
                               "id int, lv string, split string, cabin string")
    lv = {(r["column"], r["level"]): r for r in compare_levels(df, ["lv"]).collect()}
    assert lv[("lv", "b")]["one_sided"] and not lv[("lv", "a")]["one_sided"]
    assert [r["id"] for r in sort_rows(df, [F.col("id").desc()], 2).collect()] == [3, 2]
    train, test = unstack_splits(df)
    assert train.count() == 1 and test.count() == 2
    labels = spark.createDataFrame([(1, "x")], "id int, label string")
    assert attach_labels(df, labels, "id").where("label IS NULL").count() == 2
    s = {r["lv"]: r["n"] for r in group_summary(df, ["lv"], {"n": F.count("*")}).collect()}
    assert s == {"a": 2, "b": 1}
    out = df.select("id", apply_rules("lv", [(F.col("id") > 1, F.lit("late")), (F.col("id") > 2, F.lit("last"))]).alias("r"),
                    contains_flag(F.trim("cabin"), " ").alias("multi"), prefix("cabin", 1).alias("deck")).collect()
    got = {r["id"]: (r["r"], r["multi"], r["deck"]) for r in out}
    assert got == {1: ("a", "Y", "C"), 2: ("late", "N", "E"), 3: ("last", None, None)}


def test_ngrams_one_hot_log_loss_and_geometry(spark):
    from tablewright.functions.text import ngrams
    from tablewright.operators.evaluate import categorical_log_loss
    from tablewright.operators.images import reflect_pad_crop, rotated
    from tablewright.operators.relational import one_hot_columns

    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    assert [r["g"] for r in df.select(ngrams("t", 2).alias("g")).collect()] == [["a b", "b c"], [], []]
    oh = one_hot_columns(spark.createDataFrame([("x",), ("y",), (None,)], "c string"), "c", ["x", "y"]).collect()
    assert [(r["c_x"], r["c_y"]) for r in oh] == [(1, 0), (0, 1), (0, 0)]
    ll = categorical_log_loss(spark.createDataFrame([(0, [0.5, 0.5]), (1, [0.2, 0.8])], "y int, p array<double>"),
                              "y", "p").first()
    assert ll["log_loss"] == pytest.approx((-math.log(0.5) - math.log(0.8)) / 2)
    img = np.arange(6, dtype=np.uint8).reshape(2, 3, 1)
    assert rotated(img, 1).shape == (3, 2, 1) and (rotated(img, 4) == img).all()
    assert (reflect_pad_crop(img, 1, 1, 1) == img).all()
    assert reflect_pad_crop(img, 1, 0, 1)[0, 0, 0] == img[0, 1, 0]
