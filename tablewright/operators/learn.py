"""Fitting, scoring and tuning on MLlib.

Preparation (category indexing, one-hot coding, numeric imputation, optional
scaling) is an MLlib ``Pipeline`` fitted on training rows only, so the same
state is applied to holdout and test rows and is saved with the model. Many
independent fits (grid cells, folds, feature subsets) run from a small
thread pool over cached inputs, the way ``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.slices import sliced_udf


def prep_stages(categorical: Sequence[str], numeric: Sequence[str], one_hot: bool = True,
                scale: bool = False, output: str = "features") -> list:
    """Stages turning raw columns into one feature vector.

    Categories are indexed in code-point order; NULL and unseen levels get a
    reserved extra index. Numeric NULLs take the training mean.
    """
    stages: list = []
    parts: list[str] = []
    if categorical:
        idx = [f"{c}__idx" for c in categorical]
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        if one_hot:
            ohe = [f"{c}__ohe" for c in categorical]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=False, handleInvalid="keep"))
            parts += ohe
        else:
            parts += idx
    if numeric:
        imp = [f"{c}__imp" for c in numeric]
        stages.append(Imputer(inputCols=list(numeric), outputCols=imp, strategy="mean"))
        parts += imp
    raw = output + "__raw" if scale else output
    stages.append(VectorAssembler(inputCols=parts, outputCol=raw, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol=raw, outputCol=output, withMean=True, withStd=True))
    return stages


def with_room_for_levels(estimator, df: DataFrame, categorical: Sequence[str]):
    """The tree estimator with bins for every level of the widest category (it refuses fewer)."""
    levels = df.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    return estimator.copy({estimator.maxBins: max(estimator.getOrDefault("maxBins"), max(levels) + 2)})


def with_doubles(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in numeric})


def positive_probability(prob: str = "probability") -> Column:
    return vector_to_array(F.col(prob))[1]


def parallel_map(fn: Callable, items: Iterable, workers: int = 8) -> list:
    """Run independent Spark fits concurrently from the driver (jobs share the cluster)."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def random_fourier_features(features: str, output: str, n_inputs: int, n_features: int = 200,
                            gamma: float | None = None, seed: int = 42) -> Column:
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2):
    sqrt(2 / D) cos(x W + b) with W ~ N(0, 2 gamma), b ~ U(0, 2 pi). Computed in Arrow batches."""
    g = gamma if gamma is not None else 1.0 / max(1, n_inputs)
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2 * g), size=(n_inputs, n_features))
    b = rng.uniform(0, 2 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)

    def run(v: pd.Series) -> pd.Series:
        if v.empty:
            return pd.Series([], dtype=object)
        X = np.stack(v.to_numpy())
        return pd.Series(list(scale * np.cos(X @ W + b)))

    return array_to_vector(sliced_udf(run, "array<double>")(vector_to_array(F.col(features))))


def tree_rules(debug_string: str) -> list[tuple[int, str, float]]:
    """(leaf, conditions, prediction) for each leaf of a decision tree, leaves numbered in
    pre-order as in the model's leaf column, read from the model's description."""
    rules, stack, leaf = [], [], 0
    for line in debug_string.splitlines():
        s = line.strip()
        depth = (len(line) - len(line.lstrip())) // 1
        m_if = re.match(r"If \((.*)\)", s)
        m_else = re.match(r"Else \((.*)\)", s)
        m_pred = re.match(r"Predict: ([-0-9.eE]+)", s)
        if m_if or m_else:
            cond = (m_if or m_else).group(1)
            while stack and stack[-1][0] >= depth:
                stack.pop()
            stack.append((depth, cond))
        elif m_pred:
            while stack and stack[-1][0] >= depth:
                stack.pop()
            rules.append((leaf, " and ".join(c for _, c in stack) or "always", float(m_pred.group(1))))
            leaf += 1
    return rules


def cross_validate(df: DataFrame, estimator, evaluator, fold_col: str = "fold", workers: int = 4) -> DataFrame:
    """Train and test score of ``estimator`` per fold (fit on the other folds), plus rows
    'mean' and 'sd' (sample). Folds are fitted concurrently over the cached input."""
    data = df.cache()
    folds = sorted(r[fold_col] for r in data.select(fold_col).distinct().collect())

    def run(f):
        model = estimator.fit(data.where(F.col(fold_col) != f))
        return (str(f), float(evaluator.evaluate(model.transform(data.where(F.col(fold_col) != f)))),
                float(evaluator.evaluate(model.transform(data.where(F.col(fold_col) == f)))))

    rows = parallel_map(run, folds, workers=workers)
    train, test = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    sd = (lambda a: float(a.std(ddof=1)) if len(a) > 1 else float("nan"))
    rows += [("mean", float(train.mean()), float(test.mean())), ("sd", sd(train), sd(test))]
    return df.sparkSession.createDataFrame(rows, "fold string, train_score double, test_score double")
