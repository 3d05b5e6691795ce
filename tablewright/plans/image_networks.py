"""Networks on images: a dense classifier of hand signs and scoring with a saved convolutional network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.images import scaled_pixels_udf
from tablewright.operators.networks import class_probabilities, fit_dense_classifier, load_network, save_network
from tablewright.plans.images import images, normalized, valid
from tablewright.session import work_dir
from tablewright.sources.tables import write_metrics, write_table

SIGN_BYTES = 64 * 64 * 3
HELD_OUT = 0.2


def hand_sign_classification(spark: SparkSession, root: str) -> DataFrame:
    """Name the sign on every test image with the most likely train label.

    A fifth of the pictures, copies together, is held out to choose the epoch. Writes loss and accuracy per epoch, the
    chosen network, which is loaded again for scoring, and the accuracy on labelled test images.
    """
    signs = images(spark, root).where(F.col("collection") == "signs").where(F.octet_length("pixels") == SIGN_BYTES)
    train, test = signs.where("split = 'train' AND label IS NOT NULL"), signs.where("split = 'test'")
    labels = [r["label"] for r in train.select("label").distinct().orderBy("label").collect()]   # one per kind of sign
    if not labels:
        return test.select("image_id", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("probability"))
    out_dir = work_dir(spark, "hand_sign_classification")
    rows = train.select("pixels", (F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1).alias("target"),
                        (unit_hash(F.sha2("pixels", 256)) < HELD_OUT).alias("held"))
    network, history = fit_dense_classifier(rows, "pixels", "target", "held", len(labels))
    write_table(spark.createDataFrame(history, "epoch int, rows string, loss double, accuracy double"), f"{out_dir}/history")
    save_network(spark, network, f"{out_dir}/network")

    chances = class_probabilities(spark, load_network(spark, f"{out_dir}/network"), "values", [SIGN_BYTES])
    best = F.array_max("p")
    scored = test.select("image_id", "label", scaled_pixels_udf().alias("values")).select("image_id", "label", chances.alias("p")).select(
        "image_id", "label", F.get(F.array(*map(F.lit, labels)), (F.array_position("p", best) - 1).cast("int")).alias("predicted"), best.alias("probability"))
    scored = write_table(scored, f"{out_dir}/predictions")
    right = scored.where("label IS NOT NULL").agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    write_metrics(spark, f"{out_dir}/metrics", {"test_accuracy": right})
    return scored.select("image_id", "predicted", "probability")


def network_scores(spark: SparkSession, root: str, network_path: str) -> DataFrame:
    """Class probabilities of every small colour image by the network saved at ``network_path``."""
    coloured = valid(spark, root).where("collection = 'cifar'")
    small = coloured.where("height = 32 AND width = 32 AND channels = 3")
    chances = class_probabilities(spark, load_network(spark, network_path), "values", [3, 32, 32])
    return normalized(small, coloured.where("split = 'train'")).select("image_id", chances.alias("probabilities")).select(
        "image_id", "probabilities", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int").alias("predicted"))
