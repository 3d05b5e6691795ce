"""Prediction jobs return exactly one valid, non-NULL prediction per test key."""

from __future__ import annotations

import math
import os

import pytest

from tablewright.plans import census_models, images, loan_models, passenger_models
from tablewright.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _one_per_key(df, keys, expected):
    assert df.count() == expected.count()
    assert df.select(*keys).distinct().count() == df.count()
    assert df.join(expected, keys, "left_anti").count() == 0


def test_passenger_and_loan_predictions(spark, root):
    p = passenger_models.passenger_survival_prediction(spark, root)
    _one_per_key(p, ["passenger_id"], read_table(spark, root, "passengers").where("split = 'test'").select("passenger_id"))
    assert p.where("survived IS NULL OR survived NOT IN (0, 1)").count() == 0
    loans = loan_models.loan_approval_prediction(spark, root)
    _one_per_key(loans, ["loan_id"], read_table(spark, root, "loan_applications").where("split = 'test'").select("loan_id"))


def test_income_predictions(spark, root):
    out = census_models.income_level_classification(spark, root)
    _one_per_key(out, ["record_id"], read_table(spark, root, "census_income").where("split = 'test'").select("record_id"))
    assert out.where("prediction IS NULL OR prediction NOT IN (0, 1)").count() == 0


def test_digit_predictions(spark, root):
    out = images.digit_classification(spark, root)
    expected = read_table(spark, root, "images").where(
        "collection = 'digits' AND label IS NULL AND octet_length(pixels) = 784 AND height * width * channels = 784")
    _one_per_key(out, ["image_id"], expected.select("image_id"))
    assert out.where("predicted IS NULL OR predicted NOT RLIKE '^[0-9]$'").count() == 0
