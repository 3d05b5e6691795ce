"""Census income models: a balanced high-income classifier and synthetic minority records
interpolated towards near minority neighbours."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators import evaluate
from tablewright.operators.learn import parallel_map, prep_stages, with_doubles, with_room_for_levels
from tablewright.operators.nearest import nearest_rows
from tablewright.plans.census import LOW_INCOME, MISSING_TOKEN, NUMERIC_COLS, STRING_COLS, census
from tablewright.session import work_dir
from tablewright.sources.tables import write_metrics, write_table

HOLDOUT = 0.25
# Weight of a high-income row in fitting: the same as replicating it this many times.
MINORITY_WEIGHT = 3.0
SMOTE_COPIES, SMOTE_NEIGHBOURS = 5, 3


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed categories with the missing token as NULL, a 0/1 label and the holdout draw."""
    df = census(spark, root)
    strings = {c: F.when(F.trim(c) == MISSING_TOKEN, F.lit(None)).otherwise(F.trim(c)) for c in STRING_COLS}
    lab = F.trim("income_level")
    out = df.withColumns(strings).withColumns({
        "label": F.when(lab == LOW_INCOME, 0.0).otherwise(1.0), "u": unit_hash("record_id")})
    return with_doubles(out, NUMERIC_COLS)


def balanced(df: DataFrame) -> DataFrame:
    """Minority rows weighted as if replicated; computed on the rows being fitted only."""
    return df.withColumn("w", F.when(F.col("label") == 1.0, F.lit(MINORITY_WEIGHT)).otherwise(F.lit(1.0)))


def fit_classifier(train: DataFrame):
    est = GBTClassifier(labelCol="label", weightCol="w", maxIter=40, maxDepth=5, seed=42)
    est = with_room_for_levels(est, train, STRING_COLS)
    return Pipeline(stages=[*prep_stages(STRING_COLS, NUMERIC_COLS, one_hot=False), est]).fit(balanced(train))


def income_level_classification(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees with a re-weighted minority class label every test record 0 or 1.

    Writes the cleaned train and test tables, the holdout confusion matrix with
    precision, recall and F1 (fit on three quarters of train rows), and the predictions.
    """
    out_dir = work_dir(spark, "income_level_classification")
    df = cleaned(spark, root)
    train = write_table(df.where(F.col("split") == "train"), f"{out_dir}/train_clean")
    test = write_table(df.where(F.col("split") == "test"), f"{out_dir}/test_clean")
    # the holdout model and the final model are independent fits: run them side by side
    holdout_model, final_model = parallel_map(fit_classifier, [train.where(F.col("u") >= HOLDOUT), train], workers=2)
    hold = holdout_model.transform(train.where(F.col("u") < HOLDOUT))
    hold = hold.withColumn("prediction", F.col("prediction").cast("int")).withColumn("label", F.col("label").cast("int"))
    write_table(evaluate.confusion_matrix(hold, "label", "prediction", [0, 1]), f"{out_dir}/holdout_confusion")
    m = evaluate.classification_metrics(hold, "label", "prediction", 1).first()
    write_metrics(spark, f"{out_dir}/metrics", {k: m[k] for k in ("accuracy", "precision", "recall", "f1")})
    pred = final_model.transform(test).select("record_id", F.col("prediction").cast("int").alias("prediction"))
    return write_table(pred, f"{out_dir}/predictions")


def smote_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Five synthetic high-income records per minority train record.

    Numeric fields are standardised with the minority rows' statistics; each
    record's three nearest minority neighbours come from an exact search.
    Copy c picks one of them and a gap in [0, 1) by hash draws; numbers interpolate between record and neighbour, categories come from either parent.
    """
    df = cleaned(spark, root).where((F.col("split") == "train") & (F.col("label") == 1.0))
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_COLS],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_COLS]).first()
    z = [((F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(stats[f"s_{c}"] or 1.0)) for c in NUMERIC_COLS]
    minority = df.withColumn("vector", F.array(*z)).cache()
    nn = nearest_rows(minority, minority, SMOTE_NEIGHBOURS, query_id="record_id", corpus_id="record_id", exclude_self=True)
    copies = minority.select("record_id", F.explode(F.sequence(F.lit(1), F.lit(SMOTE_COPIES))).alias("copy"))
    key = F.concat(F.col("record_id").cast("string"), F.lit(":"), F.col("copy").cast("string"))
    copies = copies.withColumns({
        "rank": (F.floor(unit_hash(F.concat(key, F.lit(":nb"))) * SMOTE_NEIGHBOURS) + 1).cast("int"),
        "gap": unit_hash(F.concat(key, F.lit(":gap"))),
        "_side": unit_hash(F.concat(key, F.lit(":cat"))) < 0.5})
    n_nb = nn.groupBy("record_id").agg(F.count("*").alias("_k"))
    copies = copies.join(n_nb, "record_id").withColumn(
        "rank", F.least(F.col("rank"), F.col("_k"))).join(nn.select("record_id", "rank", "neighbour_id"),
                                                          ["record_id", "rank"])
    return between_parents(copies, minority, ["record_id", "copy", "neighbour_id"])


def between_parents(copies: DataFrame, minority: DataFrame, keep: list[str]) -> DataFrame:
    """Synthetic records: numbers ``gap`` of the way from record to neighbour, categories from the parent that ``_side`` picks."""
    a = minority.select("record_id", *NUMERIC_COLS, *STRING_COLS)
    b = minority.select(F.col("record_id").alias("neighbour_id"), *[F.col(c).alias(f"nb_{c}") for c in NUMERIC_COLS],
                        *[F.col(c).alias(f"nb_{c}") for c in STRING_COLS])
    j = copies.join(a, "record_id").join(b, "neighbour_id")
    return j.select(*keep,
                    *[(F.col(c) + F.col("gap") * (F.col(f"nb_{c}") - F.col(c))).alias(c) for c in NUMERIC_COLS],
                    *[F.when(F.col("_side"), F.col(c)).otherwise(F.col(f"nb_{c}")).alias(c) for c in STRING_COLS],
                    F.lit(1).alias("label"))
