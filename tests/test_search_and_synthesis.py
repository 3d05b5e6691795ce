"""Searches, synthetic records and rankings compared with plain NumPy versions or their own rules."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import images as image_operators
from tablewright.plans import census_models, images, loan_models, loans


def test_synthetic_records_lie_between_near_neighbours(spark, sf001):
    minority = census_models.cleaned(spark, sf001).where("split = 'train' AND label = 1").collect()
    names = census_models.NUMERIC_COLS
    values = {r["record_id"]: np.array([r[c] for c in names], float) for r in minority}
    ids, table = list(values), np.array(list(values.values()))
    spread = table.std(axis=0)
    spread[spread == 0] = 1
    made = census_models.smote_synthesis(spark, sf001).collect()
    copies = defaultdict(set)
    for row in made:
        a, b, new = values[row["record_id"]], values[row["neighbour_id"]], np.array([row[c] for c in names], float)
        assert (new >= np.minimum(a, b) - 1e-6).all() and (new <= np.maximum(a, b) + 1e-6).all()
        distances = np.sqrt((((table - a) / spread) ** 2).sum(axis=1))
        distances[ids.index(row["record_id"])] = np.inf
        assert distances[ids.index(row["neighbour_id"])] <= np.sort(distances)[census_models.SMOTE_NEIGHBOURS - 1] + 1e-9
        copies[row["record_id"]].add(row["copy"])
    assert set(copies) == set(ids) and all(c == set(range(1, census_models.SMOTE_COPIES + 1)) for c in copies.values())


def test_faces_get_the_name_of_the_nearest_known_face(spark, sf001):
    crops = images.face_crop_table(spark, sf001).withColumn("vector", image_operators.lbp_udf()).withColumn(
        "u", images.unit_hash("image_id")).collect()
    known = [r for r in crops if r["for_training"] and r["split"] == "train" and r["u"] >= images.HOLDOUT]
    gallery = np.array([r["vector"] for r in known], float)
    vectors = {(r["image_id"], r["box_no"]): np.array(r["vector"], float) for r in crops}
    found = images.face_identification(spark, sf001).collect()
    assert len(found) == len(crops) - len(known)
    for row in found:
        v = vectors[row["image_id"], row["box_no"]]
        total = gallery + v
        distances = np.divide((gallery - v) ** 2, total, out=np.zeros_like(total), where=total > 0).sum(axis=1)
        assert row["distance"] == pytest.approx(distances.min())
        assert row["predicted"] in {known[i]["label"] for i in np.flatnonzero(distances <= distances.min() + 1e-9)}


def test_loan_models_see_imputed_and_capped_fields(spark, sf001):
    fit, hold = loan_models.split_frames(spark, sf001)
    for frame in (fit, hold):
        assert frame.where(" OR ".join(f"{c} IS NULL" for c in loan_models.CATEGORICAL)).count() == 0
        assert frame.where(F.col("applicant_income") > loans.APPLICANT_INCOME_CAP).count() == 0
    filled = fit.where("loan_amount_missing = 1").first()
    group = [F.col(c).eqNullSafe(filled[c]) for c in loans.AMOUNT_BY]
    mean = fit.where(group[0] & group[1] & group[2] & (F.col("loan_amount_missing") == 0)).agg(F.avg("loan_amount")).first()[0]
    assert filled["loan_amount"] == pytest.approx(mean)


def test_important_loan_features_are_kept(spark, sf001):
    rows = sorted(loan_models.loan_feature_importance(spark, sf001).collect(), key=lambda r: r["rank"])
    importance = [r["importance"] for r in rows]
    assert importance == sorted(importance, reverse=True) and sum(importance) == pytest.approx(1)
    assert all(r["kept"] == (r["importance"] >= 0.15) for r in rows)
    assert rows[0]["feature"] == "credit_history_text" and rows[0]["permutation_drop"] > 0


def test_grid_search_marks_the_best_setting(spark, sf0001):
    rows = loan_models.loan_tree_grid_search(spark, sf0001).collect()
    assert {(r["max_depth"], r["min_leaf"]) for r in rows} == {(d, m) for d in range(1, 11) for m in (1, 5, 10, 20)}
    best = min(rows, key=lambda r: (-r["mean_accuracy"], r["max_depth"], -r["min_leaf"]))
    assert [r for r in rows if r["best"]] == [best]
