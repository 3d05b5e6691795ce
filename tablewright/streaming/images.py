"""Score digit images as they arrive with a classifier fitted once in batch.

Two checkpointed Parquet sinks read the same landing folder: valid digit images
get a predicted digit, all others go to a quarantine. Restarting either
query continues after the last committed file.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators import images as img


def can_be_scored() -> Column:
    """Whether a digit image has 28 x 28 pixels and a blob to match; never NULL."""
    return F.coalesce(img.is_valid() & (F.octet_length("pixels") == 784), F.lit(False))


def digit_rows(df: DataFrame) -> DataFrame:
    """Valid 28 x 28 digit images with scaled pixel features."""
    return df.where((F.col("collection") == "digits") & can_be_scored()).withColumn("features", array_to_vector(img.scaled_pixels_udf()))


def score(model, df: DataFrame) -> DataFrame:
    return model.transform(digit_rows(df)).select(
        "image_id", F.col("prediction").cast("int").cast("string").alias("predicted"))


def start_scoring(spark: SparkSession, landing: str, schema, model, sink: str, quarantine: str,
                  checkpoint: str) -> list[StreamingQuery]:
    """Start the scoring and quarantine queries over every file now in ``landing``."""
    stream = spark.readStream.schema(schema).parquet(landing)
    scored = score(model, stream)
    bad = stream.where((F.col("collection") == "digits") & ~can_be_scored()).select(
        "image_id", "captured_at", F.when(img.is_valid(), "not 28 x 28 pixels")
        .otherwise("blob length differs from shape").alias("reason"))
    q1 = (scored.writeStream.format("parquet").option("path", sink)
          .option("checkpointLocation", f"{checkpoint}/scores").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    return [q1, q2]
