"""Purchase count and mean amount of every product, kept current while purchases arrive.

A row counts when it is first seen, however late; copies of it are told by state kept on disk. Each
micro-batch adds one small file of changes per product under its own number, so a repeated batch
replaces its file and a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

CHANGES = "product_id string, purchase_count bigint, paid_count bigint, amount double"


def product_sums(purchases: DataFrame) -> DataFrame:
    """Rows, rows with an amount and the sum of amounts per product."""
    return purchases.groupBy("product_id").agg(F.count("*").alias("purchase_count"), F.count("purchase").alias("paid_count"),
                                               F.coalesce(F.sum("purchase"), F.lit(0.0)).cast("double").alias("amount"))


def follow_purchases(spark: SparkSession, landing: str, schema: StructType, table: str, checkpoint: str,
                     files_per_batch: int = 64) -> StreamingQuery:
    """Process every file now in ``landing`` and stop; call again after new files land to go on from there."""
    def add(batch: DataFrame, number: int) -> None:
        product_sums(batch).write.mode("overwrite").parquet(f"{table}/batch={number}")

    arrived = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (arrived.dropDuplicates().writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def product_statistics(spark: SparkSession, table: str) -> DataFrame:
    """The statistics as of the last finished batch: product_id, purchase_count and mean_purchase (NULL without amounts)."""
    totals = spark.read.schema(CHANGES).parquet(table).groupBy("product_id").agg(
        F.sum("purchase_count").alias("purchase_count"), F.sum("paid_count").alias("n"), F.sum("amount").alias("amount"))
    return totals.select("product_id", "purchase_count", F.try_divide("amount", "n").alias("mean_purchase"))


PRODUCT_STATISTICS_SQL = """
SELECT product_id, count(*) AS purchase_count, avg(purchase) AS mean_purchase
FROM (SELECT DISTINCT * FROM purchases) GROUP BY product_id
"""
