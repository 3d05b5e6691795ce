"""What was known of a shopper and a product before each purchase, as features free of later information."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import epoch_micros
from tablewright.operators.ordering import running_totals
from tablewright.operators.relational import join_null_safe
from tablewright.plans.purchases import purchases


def _before(rows: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` and time: rows, amounts and their number strictly before, and the place of that time.

    Rows of one time are added up first, so a total that includes a time less its own part is what came before it.
    Totals run over ordered buckets: a very frequent shopper or product is dealt to many tasks.
    """
    times = rows.groupBy(key, "recorded_at").agg(F.count("*").alias("rows"), F.count("purchase").alias("paid"),
                                                 F.coalesce(F.sum("purchase"), F.lit(0.0)).alias("amount"))
    totals = running_totals(times, ["recorded_at"], {"place": F.lit(1), "all_rows": "rows", "all_paid": "paid", "all_amount": "amount"}, [key])
    return totals.select(key, "recorded_at", "place", (F.col("all_rows") - F.col("rows")).alias("count"), F.try_divide(
        F.col("all_amount") - F.col("amount"), F.col("all_paid") - F.col("paid")).alias("mean"))


def purchase_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Earlier purchases of the same shopper and of the same product: how many, their mean amount, and the time since the last.

    Exact repeats of a row count once.
    """
    rows = purchases(spark, root).distinct()
    users, products = _before(rows, "user_id"), _before(rows, "product_id")
    previous = users.select("user_id", (F.col("place") + 1).alias("place"), F.col("recorded_at").alias("earlier"))
    gap = (epoch_micros("recorded_at") - epoch_micros("earlier")) / 1e6
    users = users.join(previous, ["user_id", "place"], "left").select(
        "user_id", "recorded_at", F.col("count").alias("user_count"), F.col("mean").alias("user_mean"), gap.alias("user_gap"))
    products = products.select("product_id", "recorded_at", F.col("count").alias("product_count"), F.col("mean").alias("product_mean"))
    keys = rows.select("user_id", "product_id", "recorded_at").distinct()
    found = join_null_safe(join_null_safe(keys, users, ["user_id", "recorded_at"], "left"), products, ["product_id", "recorded_at"], "left")
    return found.select("user_id", "product_id", "recorded_at", "user_count", "product_count", "user_mean", "product_mean", "user_gap")


def _history_sql(key: str) -> str:
    before = f"(PARTITION BY {key} ORDER BY recorded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"
    return (f"SELECT DISTINCT {key}, recorded_at, count(*) OVER {before} AS n, avg(purchase) OVER {before} AS mean, "
            f"max(recorded_at) OVER {before} AS earlier FROM rows_once")


PURCHASE_HISTORY_FEATURES_SQL = f"""
WITH rows_once AS (SELECT DISTINCT * FROM purchases), u AS ({_history_sql('user_id')}), p AS ({_history_sql('product_id')})
SELECT DISTINCT r.user_id, r.product_id, r.recorded_at, u.n AS user_count, p.n AS product_count, u.mean AS user_mean, p.mean AS product_mean,
  (epoch_us(r.recorded_at) - epoch_us(u.earlier)) / 1e6 AS user_gap
FROM rows_once r JOIN u ON u.user_id = r.user_id AND u.recorded_at = r.recorded_at
JOIN p ON p.product_id = r.product_id AND p.recorded_at = r.recorded_at
"""
