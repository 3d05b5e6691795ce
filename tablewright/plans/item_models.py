"""Item-sales models: the end-to-end forecast with a prediction file, a leaderboard of regressors,
a depth validation curve for regression trees, and recursive feature elimination for least squares."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.learn import parallel_map, prep_stages, with_doubles, with_room_for_levels
from tablewright.operators.linalg import moment_sums_by
from tablewright.operators.models import fit_margin_regressor
from tablewright.plans.items import clean_items, items, row_key
from tablewright.session import work_dir
from tablewright.sources.tables import write_csv, write_metrics, write_table

CATEGORICAL = ["item_fat_content", "item_type", "outlet_identifier", "outlet_size", "outlet_location_type",
               "outlet_type", "item_category"]
NUMERIC = ["item_mrp", "item_visibility", "item_weight", "outlet_years"]
HOLDOUT = 0.25
DEPTHS = list(range(1, 11))


def cleaned_for_model(df: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Cleaned rows with statistics from ``fit_rows``; visibility 0 counts as missing."""
    out = clean_items(df, fit_rows).withColumn(
        "item_visibility", F.when(F.col("item_visibility") != 0, F.col("item_visibility")))
    return with_doubles(out, NUMERIC).withColumn("y", F.col("item_outlet_sales").cast("double"))


def gbt() -> GBTRegressor:
    return GBTRegressor(labelCol="y", maxIter=40, maxDepth=3, stepSize=0.1, minInstancesPerNode=10, seed=42)


def fit_model(fit: DataFrame):
    return Pipeline(stages=[*prep_stages(CATEGORICAL, NUMERIC, one_hot=False),
                            with_room_for_levels(gbt(), fit, CATEGORICAL)]).fit(fit)


def rmse(df: DataFrame, pred: str = "prediction") -> float:
    return float(df.agg(F.sqrt(F.avg((F.col("y") - F.col(pred)) ** 2))).collect()[0][0])


def item_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on cleaned item-outlet features fitted on train rows; one non-negative
    sales forecast per distinct test (item, outlet). Writes the cleaned feature table, a
    prediction CSV and holdout RMSE next to the mean baseline."""
    out_dir = work_dir(spark, "item_sales_forecast")
    raw = items(spark, root)
    train_raw = raw.where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull())
    labelled = train_raw.withColumn("u", unit_hash(row_key()))
    fit_raw, hold_raw = labelled.where(F.col("u") >= HOLDOUT), labelled.where(F.col("u") < HOLDOUT)
    fit, hold = cleaned_for_model(fit_raw, fit_raw).cache(), cleaned_for_model(hold_raw, fit_raw)
    mean = fit.agg(F.avg("y")).collect()[0][0]
    hold_scored = fit_model(fit).transform(hold)
    metrics = {"holdout_rmse": rmse(hold_scored), "mean_baseline_rmse": rmse(hold_scored.withColumn("_m", F.lit(mean)), "_m")}
    features = cleaned_for_model(raw, train_raw)
    features = write_table(features, f"{out_dir}/features")
    model = fit_model(features.where((F.col("split") == "train") & F.col("y").isNotNull()))
    test = features.where(F.col("split") == "test").dropDuplicates(["item_identifier", "outlet_identifier"])
    pred = model.transform(test).select("item_identifier", "outlet_identifier",
                                        F.greatest(F.coalesce(F.col("prediction"), F.lit(mean)), F.lit(0.0))
                                        .alias("item_outlet_sales"))
    pred = write_table(pred, f"{out_dir}/predictions")
    write_csv(pred, f"{out_dir}/predictions_csv")
    write_metrics(spark, f"{out_dir}/metrics", metrics)
    return pred


def regressors(fit: DataFrame) -> dict:
    """The leaderboard's MLlib learners by name; trees get room for every level of ``fit``."""
    linear = LinearRegression(labelCol="y", maxIter=100)
    trees = {"tree": DecisionTreeRegressor(labelCol="y", maxDepth=5, minInstancesPerNode=20, seed=42),
             "forest": RandomForestRegressor(labelCol="y", numTrees=40, maxDepth=6, minInstancesPerNode=10, seed=42),
             "boosted": gbt()}
    return {"linear": linear.copy({linear.regParam: 1e-6}), "ridge": linear.copy({linear.regParam: 0.05}),
            "lasso": linear.copy({linear.regParam: 5.0, linear.elasticNetParam: 1.0}),
            **{name: with_room_for_levels(tree, fit, CATEGORICAL) for name, tree in trees.items()}}


def item_sales_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Train and holdout RMSE of the mean and of linear, penalised, margin and tree regressors over
    five repeated holdouts, best first. All preparation is fitted on each repeat's fit rows."""
    raw = items(spark, root).where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull())

    def run(repeat: int) -> list[tuple[str, float, float]]:
        drawn = raw.withColumn("u", unit_hash(F.concat(row_key(), F.lit(f"|{repeat}"))))
        fit_raw = drawn.where(F.col("u") >= HOLDOUT)
        fit = cleaned_for_model(fit_raw, fit_raw).cache()
        hold = cleaned_for_model(drawn.where(F.col("u") < HOLDOUT), fit_raw).cache()
        prepared = {}
        for one_hot in (True, False):
            prep = Pipeline(stages=prep_stages(CATEGORICAL, NUMERIC, one_hot=one_hot, scale=one_hot)).fit(fit)
            prepared[one_hot] = [prep.transform(d).select("features", "y").cache() for d in (fit, hold)]
        mean = F.lit(fit.agg(F.avg("y")).first()[0])
        scorers = {"mean": (False, lambda d: d.withColumn("prediction", mean))}
        for name, estimator in regressors(fit).items():
            one_hot = isinstance(estimator, LinearRegression)
            scorers[name] = (one_hot, estimator.fit(prepared[one_hot][0]).transform)
        scorers["margin"] = (True, fit_margin_regressor(prepared[True][0]))
        found = [(name, *(rmse(score(d)) for d in prepared[one_hot])) for name, (one_hot, score) in scorers.items()]
        for d in (fit, hold, *prepared[True], *prepared[False]):
            d.unpersist()
        return found

    errors: dict[str, list[tuple[float, float]]] = {}
    for found in parallel_map(run, range(1, 6), workers=5):
        for name, *pair in found:
            errors.setdefault(name, []).append(pair)
    results = [(name, *(math.sqrt(sum(e * e for e in side) / len(side)) for side in zip(*pairs)))
               for name, pairs in errors.items()]
    ranked = sorted(results, key=lambda r: (r[2], r[0]))
    return spark.createDataFrame([(*r, i + 1) for i, r in enumerate(ranked)],
                                 "model string, train_rmse double, test_rmse double, rank int")


def sales_validation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and cross-validated RMSE of regression trees for depths 1..10 (five hashed folds)."""
    raw = items(spark, root).where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull())
    raw = raw.withColumn("fold", F.least(F.floor(unit_hash(row_key()) * 5), F.lit(4)).cast("int"))
    folds = {}
    for f in range(5):
        tr_raw, te_raw = raw.where(F.col("fold") != f), raw.where(F.col("fold") == f)
        tr, te = cleaned_for_model(tr_raw, tr_raw), cleaned_for_model(te_raw, tr_raw)
        prep = Pipeline(stages=prep_stages(CATEGORICAL, NUMERIC, one_hot=False)).fit(tr)
        folds[f] = (prep.transform(tr).select("features", "y").cache(), prep.transform(te).select("features", "y").cache())
    tree = with_room_for_levels(DecisionTreeRegressor(labelCol="y", seed=42), cleaned_for_model(raw, raw), CATEGORICAL)

    def run(item):
        depth, f = item
        tr, te = folds[f]
        model = tree.copy({tree.maxDepth: depth}).fit(tr)
        return depth, f, rmse(model.transform(tr)), rmse(model.transform(te))

    scores = parallel_map(run, [(d, f) for d in DEPTHS for f in range(5)], workers=8)
    df = spark.createDataFrame(scores, "max_depth int, fold int, train_rmse double, test_rmse double")
    return df.groupBy("max_depth").agg(
        F.avg("train_rmse").alias("train_rmse_mean"), F.stddev_pop("train_rmse").alias("train_rmse_sd"),
        F.avg("test_rmse").alias("test_rmse_mean"), F.stddev_pop("test_rmse").alias("test_rmse_sd"))


# ---------------------------------------------------------------- recursive feature elimination

RFE_NUMERIC = ["item_mrp", "item_visibility", "item_weight", "outlet_years"]
RFE_CATEGORIES = ["outlet_type", "item_fat_content"]


def _solve(xtx: np.ndarray, xty: np.ndarray, cols: list[int]) -> np.ndarray:
    idx = [0] + [c + 1 for c in cols]
    beta = np.zeros(xtx.shape[0])
    beta[idx] = np.linalg.lstsq(xtx[np.ix_(idx, idx)], xty[idx], rcond=None)[0]
    return beta


def recursive_feature_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares RFE with five-fold CV RMSE per subset, from one distributed pass.

    Per-fold sums X'X, X'y and y'y (with an intercept column) are gathered once;
    every subset's fit and held-out error follow exactly from them, so the
    driver works on (features x features) blocks per fold, never on rows. Each
    step drops the feature with the smallest |coefficient x sd|; the subset
    with the lowest CV RMSE is marked best.
    """
    raw = items(spark, root).where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull())
    raw = raw.withColumn("fold", F.least(F.floor(unit_hash(row_key()) * 5), F.lit(4)).cast("int"))
    df = cleaned_for_model(raw, raw)
    means = df.agg(*[F.avg(c).alias(c) for c in RFE_NUMERIC]).collect()[0]
    names = list(RFE_NUMERIC)
    cols = [F.coalesce(F.col(c), F.lit(means[c])) for c in RFE_NUMERIC]
    for col in RFE_CATEGORIES:
        levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
        for lv in levels[1:]:
            names.append(f"{col}={lv}")
            cols.append((F.col(col) == lv).cast("double"))
    x = F.array(F.lit(1.0), *[c.cast("double") for c in cols])
    sums = moment_sums_by(df.select(x.alias("x"), F.array("y").alias("y"), "fold"), "x", "y", "fold")
    total = {k: sum(s[k] for s in sums.values()) for k in ("n", "xtx", "xty", "yty")}
    sd = np.sqrt(np.maximum(np.diag(total["xtx"]) / total["n"] - (total["xtx"][0] / total["n"]) ** 2, 0))

    def cv_rmse(subset: list[int]) -> float:
        errs = []
        for f, s in sums.items():
            beta = _solve(total["xtx"] - s["xtx"], (total["xty"] - s["xty"])[:, 0], subset)
            sse = s["yty"][0, 0] - 2 * beta @ s["xty"][:, 0] + beta @ s["xtx"] @ beta
            errs.append(math.sqrt(max(sse, 0.0) / s["n"]))
        return float(np.mean(errs))

    remaining = list(range(len(names)))
    steps = []
    while remaining:
        score = cv_rmse(remaining)
        beta = _solve(total["xtx"], total["xty"][:, 0], remaining)
        strength = {c: abs(beta[c + 1]) * sd[c + 1] for c in remaining}
        weakest = min(remaining, key=lambda c: (strength[c], names[c]))
        steps.append((len(steps) + 1, len(remaining), sorted(names[c] for c in remaining), score, names[weakest]))
        remaining.remove(weakest)
    best = min(steps, key=lambda s: (s[3], -s[1]))[0]
    rows = [(st, n, feats, sc, dr if n > 1 else None, st == best) for st, n, feats, sc, dr in steps]
    return spark.createDataFrame(rows, "step int, n_features int, features array<string>, cv_rmse double, "
                                       "dropped_next string, best boolean")
