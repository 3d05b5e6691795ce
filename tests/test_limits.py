"""Jobs keep all of their input when keys repeat, levels multiply or rows arrive late."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from tablewright.operators.learn import prep_stages, with_room_for_levels
from tablewright.plans import images as image_plans
from tablewright.plans import item_models

PURCHASE_KEY = ["user_id", "product_id", "recorded_at"]


def test_trees_accept_any_number_of_levels(spark):
    rows = [(f"outlet {i % 60}", float(i), float(i % 60)) for i in range(600)]
    frame = spark.createDataFrame(rows, "outlet string, x double, y double")
    tree = with_room_for_levels(DecisionTreeRegressor(labelCol="y", maxDepth=8), frame, ["outlet"])
    model = Pipeline(stages=[*prep_stages(["outlet"], ["x"], one_hot=False), tree]).fit(frame)
    assert model.transform(frame).agg(F.avg(F.abs(F.col("y") - F.col("prediction")))).first()[0] < 2


def test_feature_elimination_keeps_wide_categories(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tw-levels-")
    items = spark.read.parquet(f"{sf0001}/item_outlet_sales.parquet")
    wide = items.withColumn("outlet_type", F.concat(F.lit("type "), F.pmod(F.hash("item_identifier"), F.lit(60)).cast("string")))
    wide.write.parquet(f"{folder}/item_outlet_sales.parquet")
    first = item_models.recursive_feature_elimination(spark, folder).where("step = 1").first()
    levels = wide.where("split = 'train' AND item_outlet_sales IS NOT NULL").select("outlet_type").distinct().count()
    assert sum(f.startswith("outlet_type=") for f in first["features"]) == levels - 1


def test_convolution_features_cover_every_collection(spark, sf0001):
    images = spark.read.parquet(f"{sf0001}/images.parquet").where("octet_length(pixels) = height * width * channels")
    features = image_plans.conv_features(spark, sf0001)
    assert features.where("size(features) > 0").select("image_id").distinct().count() == images.select("image_id").distinct().count()
