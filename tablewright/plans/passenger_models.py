"""Passenger survival models: a random forest with holdout probabilities, a comparison of
feature sets, and the end-to-end prediction job with a submission file."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.clean import apply_fill, apply_group_fill, fit_group_medians, fit_modes
from tablewright.operators.learn import parallel_map, positive_probability, prep_stages, with_doubles
from tablewright.operators.profile import exact_quantiles
from tablewright.plans.passengers import passengers, with_features
from tablewright.session import work_dir
from tablewright.sources.tables import write_csv, write_metrics, write_table

HOLDOUT = 0.25
CATEGORICAL = ["title", "pclass_text", "sex", "embarked", "deck", "cabin_known_text", "multi_cabin_text"]
NUMERIC = ["age", "fare", "family_size", "ticket_count", "fare_per_person", "sibsp", "parch"]
FEATURE_SETS = {
    "class_title": (["pclass_text", "title"], []),
    "plus_family": (["pclass_text", "title"], ["family_size"]),
    "plus_ticket": (["pclass_text", "title"], ["family_size", "ticket_count", "fare_per_person"]),
}


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    df = with_features(passengers(spark, root)).withColumns({
        "pclass_text": F.col("pclass").cast("string"),
        "cabin_known_text": F.col("cabin_known").cast("string"),
        "multi_cabin_text": F.coalesce(F.col("multi_cabin"), F.lit(False)).cast("string"),
        "y": F.col("survived").cast("double"), "u": unit_hash("passenger_id")})
    return with_doubles(df, NUMERIC)


def impute(fit: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Age from the fit rows' median of (title, class), else their overall median; embarked from
    the fit rows' mode; fare and other numbers are filled later by the model's imputer."""
    overall = exact_quantiles(fit, "age", {"m": 0.5}).collect()
    fallback = F.lit(overall[0]["m"] if overall else None)
    medians = fit_group_medians(fit, "age", ["title", "pclass"], "_med").cache()
    modes = fit_modes(fit, ["embarked"])
    out = []
    for d in (fit, *others):
        out.append(apply_fill(apply_group_fill(d, "age", medians, ["title", "pclass"], "_med", fallback), modes))
    return out


def labelled_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = feature_frame(spark, root).where((F.col("split") == "train") & F.col("survived").isNotNull())
    fit, hold = impute(df.where(F.col("u") >= HOLDOUT), df.where(F.col("u") < HOLDOUT))
    return fit.cache(), hold.cache()


def forest(trees: int = 300) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="y", numTrees=trees, maxDepth=8, minInstancesPerNode=2, seed=42)


def fit_forest(fit: DataFrame, categorical=CATEGORICAL, numeric=NUMERIC, trees: int = 300):
    return Pipeline(stages=[*prep_stages(categorical, numeric, one_hot=False), forest(trees)]).fit(fit)


def survival_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest survival probabilities for holdout passengers; accuracy and AUC are written."""
    fit, hold = labelled_split(spark, root)
    scored = fit_forest(fit).transform(hold).withColumn("p", positive_probability())
    out = scored.select("passenger_id", F.col("p").alias("probability"),
                        (F.col("p") > 0.5).cast("int").alias("predicted"), "y", "rawPrediction")
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction").evaluate(out)
    acc = out.agg(F.avg((F.col("predicted") == F.col("y")).cast("double"))).collect()[0][0]
    write_metrics(spark, f"{work_dir(spark, 'survival_random_forest')}/metrics", {"accuracy": acc, "auc": auc})
    return out.select("passenger_id", "probability", "predicted")


def feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Holdout accuracy of the same forest on three nested passenger feature sets."""
    fit, hold = labelled_split(spark, root)

    def run(item):
        name, (cats, nums) = item
        model = fit_forest(fit, cats, nums, trees=100)
        acc = model.transform(hold).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).collect()[0][0]
        return name, len(cats) + len(nums), float(acc)

    rows = parallel_map(run, FEATURE_SETS.items(), workers=3)
    return spark.createDataFrame(rows, "feature_set string, n_features int, accuracy double")


def passenger_survival_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Forest fitted on all labelled passengers predicts every test passenger; a submission
    CSV and the holdout accuracy (from a fit on the other train rows) are written."""
    out_dir = work_dir(spark, "passenger_survival_prediction")
    fit, hold = labelled_split(spark, root)
    holdout_acc = fit_forest(fit).transform(hold).agg(
        F.avg((F.col("prediction") == F.col("y")).cast("double"))).collect()[0][0]
    df = feature_frame(spark, root)
    train = df.where((F.col("split") == "train") & F.col("survived").isNotNull())
    train, test = impute(train, df.where(F.col("split") == "test"))
    pred = fit_forest(train).transform(test).select("passenger_id", F.col("prediction").cast("int").alias("survived"))
    pred = write_table(pred, f"{out_dir}/predictions")
    write_csv(pred, f"{out_dir}/submission_csv")
    write_metrics(spark, f"{out_dir}/metrics", {"holdout_accuracy": holdout_acc})
    return pred
