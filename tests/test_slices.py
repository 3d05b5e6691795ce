"""Image jobs turn bytes into long arrays a few rows at a time."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tablewright.operators.learn import random_fourier_features
from tablewright.operators.slices import SLICE_ITEMS, SLICE_ROWS, sliced_udf
from tablewright.plans import images


def test_slices_end_by_rows_and_by_length(spark):
    def together(blobs: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([[len(blobs), v] for v in n], dtype=object)

    rows = spark.range(0, 2 * SLICE_ROWS + 500, 1, 1).withColumn(
        "blob", F.when(F.col("id") >= 2 * SLICE_ROWS, F.repeat(F.lit("x"), F.lit(SLICE_ITEMS // 4))).otherwise("").cast("binary"))
    got = rows.select("id", sliced_udf(together, "array<long>")("blob", "id").alias("v")).collect()
    assert all(r.v[1] == r.id for r in got)
    assert max(r.v[0] for r in got) <= SLICE_ROWS
    assert max(r.v[0] for r in got if r.id > 2 * SLICE_ROWS + 4) <= 4


@pytest.mark.parametrize("job", [images.image_normalization, images.image_rotation_and_crop, images.image_grayscale_flatten,
                                 images.digit_features, images.conv_features])
def test_image_arrays_are_made_in_slices(spark, sf0001, job):
    assert "slices(" in job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_kernel_features_are_made_in_slices(spark):
    rows = spark.createDataFrame([(Vectors.dense(1.0, 2.0),)], ["features"])
    made = rows.select(random_fourier_features("features", "rff", 2).alias("rff"))
    assert "slices(" in made._jdf.queryExecution().executedPlan().toString() and len(made.first()["rff"]) == 200
