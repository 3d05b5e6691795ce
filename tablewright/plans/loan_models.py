"""Loan approval models: a rule-reporting tree, a kernel-approximating margin classifier,
a model leaderboard, a cross-validated tree grid, importance-based selection, model
persistence and the end-to-end prediction job.

Preparation state (modes, means, level indexes, scaling) is always fitted on the
rows the model is fitted on.
"""

from __future__ import annotations

from statistics import fmean, stdev

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.clean import apply_fill, fit_modes
from tablewright.operators.learn import (parallel_map, positive_probability, prep_stages,
                                         random_fourier_features, tree_rules, with_doubles)
from tablewright.operators.nearest import nearest_rows
from tablewright.operators.ordering import ordered_positions
from tablewright.plans.loans import KNN_FEATURES, fit_imputer, flagged_loans, loan_feature_columns
from tablewright.session import work_dir
from tablewright.sources.tables import write_csv, write_metrics, write_table

CATEGORICAL = ["gender", "married", "dependents", "education", "self_employed", "property_area", "credit_history_text"]
NUMERIC = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "total_income",
           "log_total_income", "log_loan_amount", "instalment", "income_per_instalment", "loan_amount_missing",
           "credit_history_missing"]
HOLDOUT = 0.25


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """All applications with normalised categories, missing flags, derived numerics, a 0/1 label and the holdout draw."""
    return loan_feature_columns(flagged_loans(spark, root)).withColumns({
        "y": (F.col("loan_status") == "Y").cast("double"), "u": unit_hash("loan_id")})


def imputed(fit: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """All frames with gaps filled and incomes capped by the fit rows' statistics, ready for ``prep_stages``."""
    fill, modes = fit_imputer(fit), fit_modes(fit, ["education", "property_area"])
    return [with_doubles(apply_fill(fill(d), modes).withColumn("credit_history_text", F.col("credit_history").cast("string")),
                         NUMERIC) for d in (fit, *others)]


def split_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = model_frame(spark, root).where((F.col("split") == "train") & F.col("loan_status").isNotNull())
    fit, hold = imputed(df.where(F.col("u") >= HOLDOUT), df.where(F.col("u") < HOLDOUT))
    return fit.cache(), hold.cache()


def yn(prediction: str = "prediction") -> F.Column:
    return F.when(F.col(prediction) >= 0.5, F.lit("Y")).otherwise(F.lit("N"))


def accuracy(df: DataFrame, pred: str = "prediction") -> float:
    r = df.agg(F.avg((F.col(pred) == F.col("y")).cast("double"))).collect()[0][0]
    return float(r) if r is not None else float("nan")


def majority_accuracy(fit: DataFrame, rows: DataFrame) -> tuple[float, float]:
    """(majority label of fit rows, its accuracy on ``rows``)."""
    top = fit.groupBy("y").count().orderBy(F.col("count").desc(), F.col("y")).first()
    label = float(top["y"]) if top else 0.0
    return label, float(rows.agg(F.avg((F.col("y") == label).cast("double"))).collect()[0][0] or 0.0)


def classifiers() -> dict:
    """The leaderboard's learners (all over the same prepared features)."""
    return {
        "logistic": (LogisticRegression(labelCol="y", maxIter=100, regParam=0.01), True),
        "tree": (DecisionTreeClassifier(labelCol="y", maxDepth=4, minInstancesPerNode=10, seed=42), False),
        "forest": (RandomForestClassifier(labelCol="y", numTrees=100, maxDepth=6, seed=42), False),
        "boosted_trees": (GBTClassifier(labelCol="y", maxIter=30, maxDepth=3, seed=42), False),
    }


def fit_pipeline(estimator, fit: DataFrame, scale: bool = False, one_hot: bool = True) -> PipelineModel:
    return Pipeline(stages=[*prep_stages(CATEGORICAL, NUMERIC, one_hot=one_hot, scale=scale), estimator]).fit(fit)


# ---------------------------------------------------------------- tree with rules

def loan_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Classification tree on imputed and derived loan features; holdout predictions with the
    leaf each loan reaches. The rules table (leaf, conditions, prediction) is written."""
    fit, hold = split_frames(spark, root)
    tree = DecisionTreeClassifier(labelCol="y", maxDepth=4, minInstancesPerNode=10, leafCol="leaf", seed=42)
    model = fit_pipeline(tree, fit, one_hot=False)
    out_dir = work_dir(spark, "loan_decision_tree")
    rules = tree_rules(model.stages[-1].toDebugString)
    write_table(spark.createDataFrame(rules, "leaf int, conditions string, prediction double"), f"{out_dir}/rules")
    scored = model.transform(hold)
    write_metrics(spark, f"{out_dir}/metrics", {"holdout_accuracy": accuracy(scored),
                                                "majority_accuracy": majority_accuracy(fit, hold)[1]})
    return scored.select("loan_id", yn().alias("predicted"), F.col("leaf").cast("int"))


# ---------------------------------------------------------------- margin classifier

def margin_model(fit: DataFrame) -> PipelineModel:
    """Standardised features, random Fourier features of an RBF kernel, then a linear SVM."""
    prep = Pipeline(stages=prep_stages(CATEGORICAL, NUMERIC, scale=True)).fit(fit)
    n_inputs = len(prep.transform(fit.limit(1)).first()["features"])
    return prep, n_inputs


def _rff(df: DataFrame, n_inputs: int) -> DataFrame:
    return df.withColumn("rff", random_fourier_features("features", "rff", n_inputs))


def fit_margin(fit: DataFrame):
    prep, n_inputs = margin_model(fit)
    svm = LinearSVC(featuresCol="rff", labelCol="y", regParam=0.01, maxIter=100).fit(_rff(prep.transform(fit), n_inputs))
    return lambda df: svm.transform(_rff(prep.transform(df), n_inputs))


def loan_margin_classifier(spark: SparkSession, root: str) -> DataFrame:
    """RBF-kernel margin classifier approximated by random Fourier features and a linear SVM."""
    fit, hold = split_frames(spark, root)
    score = fit_margin(fit)
    return score(hold).select("loan_id", yn().alias("predicted"))


# ---------------------------------------------------------------- leaderboard

def knn_scores(fit: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest fit rows (raw Euclidean over the numeric loan fields).

    Rows that still lack a field after imputation get the fit rows' majority label.
    """
    def vec(d: DataFrame) -> DataFrame:
        ok = F.lit(True)
        for c in KNN_FEATURES:
            ok = ok & F.col(c).isNotNull()
        return d.where(ok).withColumn("vector", F.array(*[F.col(c).cast("double") for c in KNN_FEATURES]))
    f, r = vec(fit), vec(rows)
    nn = nearest_rows(r, f, k, query_id="loan_id", corpus_id="loan_id", exclude_self=True)
    votes = nn.join(f.select(F.col("loan_id").alias("neighbour_id"), F.col("y").alias("_y")), "neighbour_id") \
        .groupBy("loan_id").agg(F.avg("_y").alias("_share"))
    return rows.join(votes, "loan_id", "left").withColumn(
        "prediction", (F.coalesce("_share", F.lit(majority_accuracy(fit, fit)[0])) >= 0.5).cast("double"))


def loan_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Train and holdout accuracy of several classifiers, best holdout first."""
    fit, hold = split_frames(spark, root)
    results = [("majority_baseline", majority_accuracy(fit, fit)[1], majority_accuracy(fit, hold)[1])]

    def run(item):
        name, spec = item
        if name == "k_nearest_neighbours":
            return name, accuracy(knn_scores(fit, fit)), accuracy(knn_scores(fit, hold))
        if name == "margin_classifier":
            margin = fit_margin(fit)
            return name, accuracy(margin(fit)), accuracy(margin(hold))
        est, one_hot = spec
        model = fit_pipeline(est, fit, one_hot=one_hot)
        return name, accuracy(model.transform(fit)), accuracy(model.transform(hold))

    learners = [*classifiers().items(), ("k_nearest_neighbours", None), ("margin_classifier", None)]
    results += parallel_map(run, learners, workers=6)
    ordered = sorted(results, key=lambda r: (-r[2], r[0]))
    rows = [(n, float(tr), float(te), i + 1) for i, (n, tr, te) in enumerate(ordered)]
    return spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double, rank int")


# ---------------------------------------------------------------- grid search

GRID_DEPTHS = list(range(1, 11))
GRID_MIN_LEAF = [1, 5, 10, 20]


def loan_tree_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validated accuracy of a tree over depth x minimum leaf size; the best
    setting is refitted on all train rows and saved."""
    df = model_frame(spark, root).where((F.col("split") == "train") & F.col("loan_status").isNotNull())
    df = df.withColumn("fold", F.least(F.floor(F.col("u") * 5), F.lit(4)).cast("int"))
    # fold-specific preparation, fitted on each fold's training part only
    folds = {}
    for f in range(5):
        tr, te = imputed(df.where(F.col("fold") != f), df.where(F.col("fold") == f))
        prep = Pipeline(stages=prep_stages(CATEGORICAL, NUMERIC, one_hot=False)).fit(tr)
        folds[f] = (prep.transform(tr).select("features", "y").cache(), prep.transform(te).select("features", "y").cache())

    def run(item):
        depth, leaf, f = item
        tr, te = folds[f]
        model = DecisionTreeClassifier(labelCol="y", maxDepth=depth, minInstancesPerNode=leaf, seed=42).fit(tr)
        return depth, leaf, f, accuracy(model.transform(te))

    cells = [(d, m, f) for d in GRID_DEPTHS for m in GRID_MIN_LEAF for f in range(5)]
    scores = parallel_map(run, cells, workers=8)
    by_setting: dict[tuple[int, int], list[float]] = {}
    for depth, leaf, _, score in scores:  # in fold order, so equal scores give equal means
        by_setting.setdefault((depth, leaf), []).append(score)
    summary = [(depth, leaf, fmean(s), stdev(s)) for (depth, leaf), s in by_setting.items()]
    best = min(summary, key=lambda r: (-r[2], r[0], -r[1]))
    full = imputed(df)[0]
    model = fit_pipeline(DecisionTreeClassifier(labelCol="y", maxDepth=best[0], minInstancesPerNode=best[1], seed=42), full, one_hot=False)
    model.write().overwrite().save(f"{work_dir(spark, 'loan_tree_grid_search')}/best_model")
    return spark.createDataFrame([(*r, r == best) for r in summary], "max_depth int, min_leaf int, mean_accuracy double, sd_accuracy double, "
                                       "best boolean")


# ---------------------------------------------------------------- importance

def loan_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest importance per loan feature (kept when >= 0.15) and the holdout accuracy
    lost when that feature's values are permuted across holdout rows."""
    fit, hold = split_frames(spark, root)
    features = CATEGORICAL + NUMERIC
    model = fit_pipeline(RandomForestClassifier(labelCol="y", numTrees=100, maxDepth=6, seed=42), fit, one_hot=False)
    importances = model.stages[-1].featureImportances.toArray()
    base = accuracy(model.transform(hold))
    # assembler order: indexed categories, then imputed numerics
    hold_pos = ordered_positions(hold, ["loan_id"], name="_row").cache()

    def permuted_drop(name: str) -> float:
        draw = unit_hash(F.concat(F.col("loan_id"), F.lit(f":{name}")))
        values = ordered_positions(hold_pos.select(F.col(name).alias("_v"), draw.alias("_d"), "loan_id"),
                                   ["_d", "loan_id"], name="_row").select("_row", "_v")
        shuffled = hold_pos.join(values, "_row").withColumn(name, F.col("_v")).drop("_v", "_row")
        return base - accuracy(model.transform(shuffled))

    drops = parallel_map(permuted_drop, features, workers=4)
    ranked = sorted(zip(features, importances, drops), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(i), r + 1, bool(i >= 0.15), float(d)) for r, (f, i, d) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int, kept boolean, "
                                       "permutation_drop double")


# ---------------------------------------------------------------- persistence and prediction

def model_save_and_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit preparation and logistic regression on fit rows, save model, metrics and epoch,
    reload in a fresh session and score the holdout with both copies."""
    fit, hold = split_frames(spark, root)
    model = fit_pipeline(LogisticRegression(labelCol="y", maxIter=100, regParam=0.01), fit)
    out_dir = work_dir(spark, "model_save_and_reload")
    model.write().overwrite().save(f"{out_dir}/model")
    summary = model.stages[-1].summary
    write_metrics(spark, f"{out_dir}/metrics", {"holdout_accuracy": accuracy(model.transform(hold)),
                                                "epoch": summary.totalIterations})
    write_table(hold, f"{out_dir}/holdout")
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(f"{out_dir}/model")
    b = reloaded.transform(fresh.read.parquet(f"{out_dir}/holdout")).select(
        "loan_id", positive_probability().alias("probability_reloaded"))
    b = write_table(b, f"{out_dir}/reloaded_scores")
    a = model.transform(hold).select("loan_id", positive_probability().alias("probability"))
    return a.join(spark.read.parquet(f"{out_dir}/reloaded_scores"), "loan_id")


def loan_approval_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees on imputed and derived loan features, fitted on all train
    applications; predicts Y or N for every test application. Holdout accuracy (from a fit on
    the other train rows), the majority baseline and a prediction CSV are written."""
    out_dir = work_dir(spark, "loan_approval_prediction")
    fit, hold = split_frames(spark, root)
    est = GBTClassifier(labelCol="y", maxIter=30, maxDepth=3, seed=42)
    holdout_acc = accuracy(fit_pipeline(est, fit, one_hot=False).transform(hold))
    df = model_frame(spark, root)
    train = df.where((F.col("split") == "train") & F.col("loan_status").isNotNull())
    train, test = imputed(train, df.where(F.col("split") == "test"))
    model = fit_pipeline(est, train.cache(), one_hot=False)
    pred = model.transform(test).select("loan_id", yn().alias("loan_status"))
    pred = write_table(pred, f"{out_dir}/predictions")
    write_csv(pred, f"{out_dir}/predictions_csv")
    write_metrics(spark, f"{out_dir}/metrics", {"holdout_accuracy": holdout_acc,
                                                "majority_accuracy": majority_accuracy(fit, hold)[1]})
    return pred
