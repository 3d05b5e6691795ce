"""Mixed naive Bayes and the comparison of resampling methods against SQL and by hand."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from tablewright.operators.bayes import fit_mixed_naive_bayes, score_mixed_naive_bayes
from tablewright.plans import census_bayes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_bayes_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(census_bayes.income_mixed_naive_bayes(spark, root), census_bayes.INCOME_MIXED_NAIVE_BAYES_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resampling_comparison_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = census_bayes.income_resampling_comparison(spark, root).cache()
    compare(found.where("treatment <> 'smote'"), census_bayes.INCOME_RESAMPLING_COMPARISON_SQL, root)
    smote = found.where("treatment = 'smote'").first()
    assert 0 < smote["accuracy"] < 1 and math.isclose(smote["tnr"] + smote["fpr"], 1)


def test_odds_by_hand_with_missing_values_and_unseen_levels(spark):
    # Made-up rows: level, flag, number, class.
    rows = [("a", "x", 1.0, 1), ("a", None, 3.0, 1), ("b", "x", 5.0, 0), ("b", "y", 5.0, 0), ("b", "y", None, 0)]
    train = spark.createDataFrame(rows, "lv string, flag string, number double, y int")
    test = spark.createDataFrame([("a", "x", 2.0), ("new", "new", 5.0), (None, None, None)], "lv string, flag string, number double")
    models = fit_mixed_naive_bayes(train, "y", ["lv"], ["flag"], ["number"])
    got = [r.log_odds for r in score_mixed_naive_bayes(test, models, ["lv", "flag"], ["number"]).collect()]
    prior = math.log(2 / 3)
    density = lambda x, m, s: -math.log(s) - ((x - m) / s) ** 2 / 2
    odds = lambda x: density(x, 2, math.sqrt(2)) - density(x, 5, 0.001)
    want = [prior + math.log(3 / 4) - math.log(1 / 5) + math.log(2 / 3) - math.log(2 / 5) + odds(2.0),
            prior + math.log(1 / 4) - math.log(1 / 5) + math.log(1 / 3) - math.log(1 / 5) + odds(5.0), prior]
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, want))


def test_training_rows_of_one_class_predict_the_other_never(spark):
    train = spark.createDataFrame([("a", 1)], "lv string, y int")
    for rows, said in ((train, 1), (train.withColumn("y", F.lit(0)), 0), (train.limit(0), 0)):
        models = fit_mixed_naive_bayes(rows, "y", ["lv"], [], [])
        got = score_mixed_naive_bayes(train.select("lv"), models, ["lv"], []).first()
        assert got.log_odds is None and got.prediction == said
