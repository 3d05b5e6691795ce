"""Constant baselines for every labelled project table: the fit-row mean for regression
tables and the fit-row majority class for classification tables, scored on a hashed
holdout of a quarter of the train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import join_key, purchase_key, sql_unit_hash, unit_hash
from tablewright.sources.tables import read_table

HOLDOUT = 0.25


def _labelled(spark: SparkSession, root: str) -> list[tuple[str, str, DataFrame]]:
    """(dataset, task, rows with key draw ``u`` and text or numeric ``y``) per table."""
    items = read_table(spark, root, "item_outlet_sales")
    purchases = read_table(spark, root, "purchases").dropDuplicates()
    loans = read_table(spark, root, "loan_applications")
    passengers = read_table(spark, root, "passengers")
    census = read_table(spark, root, "census_income")
    census_label = F.when(F.trim("income_level") == "-50000", F.lit("0")).otherwise(F.lit("1"))
    out = [
        ("item_outlet_sales", "mean", items.select(unit_hash(join_key("item_identifier", "outlet_identifier")).alias("u"),
                                                   F.col("item_outlet_sales").alias("y"), "split")),
        ("purchases", "mean", purchases.select(unit_hash(purchase_key()).alias("u"), F.col("purchase").alias("y"),
                                               "split")),
        ("loan_applications", "majority", loans.select(unit_hash("loan_id").alias("u"),
                                                       F.col("loan_status").alias("y"), "split")),
        ("passengers", "majority", passengers.select(unit_hash("passenger_id").alias("u"),
                                                     F.col("survived").cast("string").alias("y"), "split")),
        ("census_income", "majority", census.select(unit_hash("record_id").alias("u"), census_label.alias("y"),
                                                    "split")),
    ]
    return [(name, task, df.where((F.col("split") == "train") & F.col("y").isNotNull())) for name, task, df in out]


def baseline_models(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset: the constant, its metric (RMSE or accuracy) on the holdout, and n."""
    rows = []
    for name, task, df in _labelled(spark, root):
        fit, hold = df.where(F.col("u") >= HOLDOUT), df.where(F.col("u") < HOLDOUT)
        if task == "mean":
            m = fit.agg(F.avg("y")).collect()[0][0]
            r = hold.agg(F.count("*").alias("n"), F.sqrt(F.avg((F.col("y") - F.lit(m)) ** 2)).alias("s")).collect()[0]
            value = F.lit(m).cast("double").cast("string")
            rows.append((name, "mean", value, "rmse", r["s"], r["n"]))
        else:
            top = (fit.groupBy("y").agg(F.count("*").alias("c")).orderBy(F.col("c").desc(), F.col("y"))
                   .limit(1).collect())
            label = top[0]["y"] if top else None
            r = hold.agg(F.count("*").alias("n"), F.avg((F.col("y") == F.lit(label)).cast("double")).alias("s")).collect()[0]
            rows.append((name, "majority", F.lit(label), "accuracy", r["s"], r["n"]))
    parts = [spark.range(1).select(F.lit(d).alias("dataset"), F.lit(b).alias("baseline"), v.alias("value"),
                                   F.lit(m).alias("metric"), F.lit(s).cast("double").alias("score"),
                                   F.lit(n).cast("bigint").alias("n"))
             for d, b, v, m, s, n in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql(name: str, key: str, y: str, task: str, table: str) -> str:
    u = sql_unit_hash(key)
    base = f"(SELECT {u} AS u, {y} AS y FROM {table} WHERE split = 'train' AND {y} IS NOT NULL)"
    if task == "mean":
        return (f"SELECT '{name}' AS dataset, 'mean' AS baseline, CAST(m AS VARCHAR) AS value, 'rmse' AS metric, "
                f"sqrt(avg(pow(y - m, 2))) AS score, count(*) AS n FROM {base} b, "
                f"(SELECT avg(y) AS m FROM {base} WHERE u >= 0.25) f WHERE b.u < 0.25 GROUP BY m")
    return (f"SELECT '{name}' AS dataset, 'majority' AS baseline, any_value(m) AS value, 'accuracy' AS metric, "
            f"avg((y = m)::INT::DOUBLE) AS score, count(*) AS n FROM {base} b, "
            f"(SELECT y AS m FROM {base} WHERE u >= 0.25 GROUP BY y ORDER BY count(*) DESC, y LIMIT 1) f WHERE b.u < 0.25")


BASELINE_MODELS_SQL = " UNION ALL ".join([
    _sql("item_outlet_sales", "item_identifier || '|' || outlet_identifier", "item_outlet_sales", "mean",
         "item_outlet_sales"),
    _sql("purchases", "CAST(user_id AS VARCHAR) || '|' || product_id || '|' || CAST(epoch_us(recorded_at) AS VARCHAR)",
         "purchase", "mean", "(SELECT DISTINCT * FROM purchases)"),
    _sql("loan_applications", "loan_id", "loan_status", "majority", "loan_applications"),
    _sql("passengers", "CAST(passenger_id AS VARCHAR)", "CAST(survived AS VARCHAR)", "majority", "passengers"),
    _sql("census_income", "CAST(record_id AS VARCHAR)",
         "CASE WHEN trim(income_level) = '-50000' THEN '0' ELSE '1' END", "majority", "census_income"),
])
