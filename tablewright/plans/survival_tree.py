"""A pruned survival tree whose size is chosen by repeated cross-validation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.boosting import Bins, cells, fit_bins
from tablewright.operators.pruning import accuracy_by_alpha, classify, grow_tree, leaf_rules, prune
from tablewright.operators.sampling import repeated_positions
from tablewright.plans.passengers import passengers, with_features
from tablewright.session import work_dir
from tablewright.sources.tables import write_csv, write_table

#: Most bins of each number; all others than the fare share are small whole numbers.
NUMBERS = {"pclass": 4, "family_size": 32, "ticket_count": 32, "fare_per_person": 128}
LEVELS = ["title"]
REPEATS, FOLDS = 10, 3


def _arrays(table: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.stack(table["x"].to_numpy()).astype(np.int64), table["n"].to_numpy(float), table["s"].to_numpy(float)


def condition(bins: Bins, feature: int, chosen: frozenset[int], inside: bool) -> str:
    """One split as text, e.g. ``fare_per_person <= 7.5`` or ``title in (Miss, Mrs)``."""
    name = bins.columns[feature]
    if name in bins.edges:
        last = max(chosen)
        if not last:
            return f"{name} is {'' if inside else 'not '}missing"
        return f"{name} {'<=' if inside else '>'} {bins.edges[name][last - 1]:g}" + (" or missing" if inside else "")
    found = sorted(level for level, i in bins.levels[name].items() if i in chosen)
    return f"{name} {'in' if inside else 'not in'} ({', '.join([*found, *(['others'] if bins.other[name] in chosen else [])])})"


def survival_tree_pruning(spark: SparkSession, root: str) -> DataFrame:
    """Every tree of the pruning sequence with its errors and cross-validated accuracy, the best one marked.

    Rows are shrunk to cells of equal features, so each of the 30 cross-validation trees fits into one task whatever the
    number of passengers. Writes the best tree's rules and its prediction for every test passenger.
    """
    every = with_features(passengers(spark, root)).withColumn("y", F.col("survived").cast("double"))
    train = every.where("split = 'train' AND y IS NOT NULL").cache()
    bins = fit_bins(train, NUMBERS, LEVELS, "y")
    categorical = [bins.columns.index(c) for c in LEVELS]
    x: Column = F.array(*map(bins.of, bins.columns))
    known = cells(train, bins, "y").toPandas()   # bounded by the bins
    schema = "leaves int, errors bigint, alpha double, cv_accuracy double, best boolean"
    if known.empty:
        return spark.createDataFrame([], schema)
    tree = grow_tree(*_arrays(known), categorical)
    sequence = prune(tree)
    alphas = [alpha for *_, alpha in sequence]

    def held_out(group: pd.DataFrame) -> pd.DataFrame:
        fit, held = group[group["fold"] != group["held"]], group[group["fold"] == group["held"]]
        if fit.empty or held.empty:
            return pd.DataFrame({"step": [], "accuracy": []})
        other = grow_tree(*_arrays(fit), categorical)
        prune(other)
        return pd.DataFrame({"step": range(len(alphas)), "accuracy": accuracy_by_alpha(other, *_arrays(held), alphas)})

    dealt = repeated_positions(train.select("passenger_id", "survived", "y", x.alias("x")), "passenger_id", REPEATS, strata=["survived"])
    folds = dealt.groupBy("repeat", ((F.col("position") - 1) % FOLDS).cast("int").alias("fold"), "x").agg(
        F.count("*").alias("n"), F.sum("y").alias("s"))
    each = folds.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
    found = each.groupBy("repeat", "held").applyInPandas(held_out, "step int, accuracy double")
    accuracy = {r["step"]: r["a"] for r in found.groupBy("step").agg(F.avg("accuracy").alias("a")).collect()}
    best = min(range(len(sequence)), key=lambda i: (-round(accuracy.get(i, 0.0), 12), sequence[i][0]))

    out_dir = work_dir(spark, "survival_tree_pruning")
    rules = [(i, " and ".join(condition(bins, *c) for c in path) or "always", node.prediction, int(node.n))
             for i, (path, node) in enumerate(leaf_rules(tree, alphas[best]))]
    write_table(spark.createDataFrame(rules, "leaf int, conditions string, prediction int, n_rows bigint"), f"{out_dir}/rules")
    survives = F.pandas_udf(lambda v: pd.Series(classify(tree, np.stack(v.to_numpy()).astype(np.int64), alphas[best]) if len(v) else [], dtype=int),
                            "int")
    write_csv(every.where("split = 'test'").select("passenger_id", survives(x).alias("survived")), f"{out_dir}/predictions_csv")
    train.unpersist()
    return spark.createDataFrame([(*step, accuracy.get(i), i == best) for i, step in enumerate(sequence)], schema)
