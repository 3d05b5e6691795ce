"""Quality bars of the model jobs on sf0.01: each model must beat its constant baseline
and meet the accuracy or recall its job promises."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.plans import images, loan_models, passenger_models
from tablewright.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _acc(df, a, b):
    return df.agg(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def test_digit_holdout_accuracy(spark, root):
    df = images.digit_features(spark, root).where(F.col("label").isNotNull()).withColumns(
        {"y": F.col("label").cast("double"), "u": unit_hash("image_id")})
    model = images.fit_digit_model(df.where(F.col("u") >= 0.25))
    assert _acc(model.transform(df.where(F.col("u") < 0.25)), "prediction", "y") >= 0.9


def test_loan_leaderboard_beats_majority(spark, root):
    rows = {r["model"]: r for r in loan_models.loan_model_leaderboard(spark, root).collect()}
    base = rows.pop("majority_baseline")
    assert max(r["test_accuracy"] for r in rows.values()) > base["test_accuracy"]
    assert sorted(r["rank"] for r in [*rows.values(), base]) == list(range(1, len(rows) + 2))


def test_survival_forest(spark, root):
    p = read_table(spark, root, "passengers").where("split = 'train' AND survived IS NOT NULL")
    p = p.withColumn("u", unit_hash("passenger_id"))
    hold, fit = p.where("u < 0.25"), p.where("u >= 0.25")
    major = fit.groupBy("survived").count().orderBy(F.desc("count"), "survived").first()[0]
    out = passenger_models.survival_random_forest(spark, root).join(hold, "passenger_id")
    assert _acc(out, "predicted", "survived") > _acc(hold.withColumn("m", F.lit(major)), "survived", "m")
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="probability").evaluate(
        out.withColumn("y", F.col("survived").cast("double")))
    assert auc > 0.7


def test_item_sales_model_beats_mean(spark, root):
    from tablewright.plans import item_models
    from tablewright.plans.items import items, row_key

    raw = items(spark, root).where("split = 'train' AND item_outlet_sales IS NOT NULL").withColumn(
        "u", unit_hash(row_key()))
    fit_raw, hold_raw = raw.where("u >= 0.25"), raw.where("u < 0.25")
    fit = item_models.cleaned_for_model(fit_raw, fit_raw)
    hold = item_models.cleaned_for_model(hold_raw, fit_raw)
    mean = fit.agg(F.avg("y")).first()[0]
    scored = item_models.fit_model(fit).transform(hold)
    assert item_models.rmse(scored) < item_models.rmse(scored.withColumn("_m", F.lit(mean)), "_m")


def test_census_classifier_beats_guessing(spark, root):
    from tablewright.operators import evaluate
    from tablewright.plans import census_models

    train = census_models.cleaned(spark, root).where("split = 'train'")
    fit, hold = train.where("u >= 0.25"), train.where("u < 0.25")
    scored = census_models.fit_classifier(fit).transform(hold).withColumns(
        {"prediction": F.col("prediction").cast("int"), "label": F.col("label").cast("int")})
    m = evaluate.classification_metrics(scored, "label", "prediction", 1).first()
    p, q = fit.agg(F.avg("label")).first()[0], hold.agg(F.avg("label")).first()[0]
    assert m["accuracy"] >= 0.85
    assert (m["f1"] or 0.0) > 2 * p * q / (p + q)


def test_correlated_feature_drop_matches_numpy(spark, root):
    import numpy as np

    from tablewright.operators.selection import correlated_drop
    from tablewright.plans import items

    cols = items.CORR_COLS
    rows = read_table(spark, root, "item_outlet_sales").where("split = 'train'").select(*cols).dropna().collect()
    C = np.corrcoef(np.array([[r[c] for c in cols] for r in rows], dtype=np.float64), rowvar=False)
    corr = {(a, b): C[i, j] for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j}
    mean_abs, dropped = correlated_drop(corr, cols, 0.7)
    out = {r["column"]: r for r in items.correlated_feature_drop(spark, root).collect()}
    for c in cols:
        assert out[c]["mean_abs_corr"] == pytest.approx(mean_abs[c]) and out[c]["dropped"] == (c in dropped)


def test_validation_curve_law(spark, root):
    from tablewright.plans import item_models, items

    curve = sorted(item_models.sales_validation_curve(spark, root).collect(), key=lambda r: r["max_depth"])
    train = [r["train_rmse_mean"] for r in curve]
    assert all(b <= a * 1.01 for a, b in zip(train, train[1:]))
    mean_cv = {r["fold"]: r for r in items.sales_cross_validation(spark, root).collect()}["mean"]
    assert curve[0]["test_rmse_mean"] < mean_cv["test_rmse"]


def _loan_holdout(spark, root):
    loans = read_table(spark, root, "loan_applications").where("split = 'train' AND loan_status IS NOT NULL")
    loans = loans.withColumn("u", unit_hash("loan_id"))
    hold, fit = loans.where("u < 0.25"), loans.where("u >= 0.25")
    major = fit.groupBy("loan_status").count().orderBy(F.desc("count"), "loan_status").first()[0]
    return hold, _acc(hold.withColumn("m", F.lit(major)), "loan_status", "m")


def test_loan_tree_and_margin_classifier(spark, root):
    hold, majority = _loan_holdout(spark, root)
    tree = loan_models.loan_decision_tree(spark, root).join(hold, "loan_id")
    margin = loan_models.loan_margin_classifier(spark, root).join(hold, "loan_id")
    assert tree.count() == hold.count() and tree.where("leaf IS NULL OR predicted IS NULL").count() == 0
    assert _acc(tree, "predicted", "loan_status") > majority
    assert _acc(margin, "predicted", "loan_status") >= majority


def test_feature_sets_beat_majority_on_sf01(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    p = read_table(spark, root, "passengers").where("split = 'train' AND survived IS NOT NULL")
    p = p.withColumn("u", unit_hash("passenger_id"))
    hold, fit = p.where("u < 0.25"), p.where("u >= 0.25")
    major = fit.groupBy("survived").count().orderBy(F.desc("count"), "survived").first()[0]
    majority = _acc(hold.withColumn("m", F.lit(major)), "survived", "m")
    rows = passenger_models.feature_set_comparison(spark, root).collect()
    assert {r["feature_set"] for r in rows} == {"class_title", "plus_family", "plus_ticket"}
    assert all(r["accuracy"] > majority for r in rows)


def test_saved_model_scores_identically(spark, root):
    out = loan_models.model_save_and_reload(spark, root)
    hold, _ = _loan_holdout(spark, root)
    assert out.count() == hold.count()
    assert out.where(F.abs(F.col("probability") - F.col("probability_reloaded")) > 1e-12).count() == 0


def test_loan_approval_model_beats_majority(spark, root):
    from pyspark.ml.classification import GBTClassifier

    fit, hold = loan_models.split_frames(spark, root)
    model = loan_models.fit_pipeline(GBTClassifier(labelCol="y", maxIter=30, maxDepth=3, seed=42), fit, one_hot=False)
    _, majority = loan_models.majority_accuracy(fit, hold)
    assert loan_models.accuracy(model.transform(hold)) > majority
    preds = loan_models.loan_approval_prediction(spark, root)
    assert preds.where("loan_status NOT IN ('Y', 'N') OR loan_status IS NULL").count() == 0
