"""The lasso path of item sales: which features enter as the penalty falls, and the best penalty."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.linalg import lasso, moment_sums_by
from tablewright.plans.item_models import HOLDOUT
from tablewright.plans.items import clean_items, items, row_key
from tablewright.session import work_dir
from tablewright.sources.tables import write_metrics

NUMBERS = ["item_weight", "item_mrp", "item_visibility", "outlet_years"]
LEVELS = ["item_fat_content", "item_type", "outlet_type", "outlet_location_type"]
PENALTIES, REPEATS = 30, 5


def centred(m: dict, minus: dict | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, G and c of moments whose first column is 1 and last the label; ``minus`` is taken off first."""
    xtx, n = (m["xtx"] - minus["xtx"], m["n"] - minus["n"]) if minus else (m["xtx"], m["n"])
    means = xtx[0] / n
    cov = xtx / n - np.outer(means, means)
    return means, cov[1:-1, 1:-1], cov[1:-1, -1]


def path(gram: np.ndarray, target: np.ndarray, alphas: list[float]) -> list[np.ndarray]:
    """Coefficients for falling penalties, each search starting from the last solution."""
    found, b = [], None
    for alpha in alphas:
        b = lasso(gram, target, alpha, b)
        found.append(b)
    return found


def item_sales_lasso_path(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of every feature for 30 falling penalties, from the moments of a single pass.

    The same pass gives the moments of five repeated holdouts; the penalty with the lowest error there is reported.
    """
    rows = clean_items(items(spark, root)).where("split = 'train' AND item_outlet_sales IS NOT NULL")
    schema = "k int, feature string, alpha double, coefficient double"
    # Few levels per column: types of items and outlets.
    seen = rows.agg(F.avg("item_weight").alias("mean"), *[F.min(F.col(c).cast("double")).alias(f"min_{c}") for c in NUMBERS], *[
        F.max(F.col(c).cast("double")).alias(f"max_{c}") for c in NUMBERS], *[F.sort_array(F.collect_set(c)).alias(c) for c in LEVELS]).first()
    if not seen["max_item_mrp"]:
        return spark.createDataFrame([], schema)
    names, columns = list(NUMBERS), []
    for c in NUMBERS:
        low, high = seen[f"min_{c}"] or 0.0, seen[f"max_{c}"] or 0.0
        value = F.coalesce(F.col(c).cast("double"), F.lit(seen["mean"] if c == "item_weight" else low), F.lit(low))
        columns.append((value - low) / (high - low) if high > low else F.lit(0.0))
    for c in LEVELS:
        for level in seen[c][1:]:
            names.append(f"{c}={level}")
            columns.append(F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)))
    x = F.array(F.lit(1.0), *columns, F.col("item_outlet_sales").cast("double"))
    held = F.filter(F.array(F.lit(0), *[F.when(unit_hash(F.concat(row_key(), F.lit(f"|{s}"))) < HOLDOUT, s) for s in range(1, REPEATS + 1)]),
                    lambda s: s.isNotNull())
    sums = moment_sums_by(rows.select(F.explode(held).alias("part"), x.alias("x"), F.array(F.lit(0.0)).alias("y")), "x", "y", "part")

    _, gram, target = centred(sums[0])
    largest = float(np.abs(target).max())
    alphas = [largest / 10 ** (k / 10) for k in range(1, PENALTIES + 1)]
    found = path(gram, target, alphas)

    errors = np.zeros(PENALTIES)
    for s in set(sums) - {0}:
        means, fit_gram, fit_target = centred(sums[0], sums[s])
        for k, b in enumerate(path(fit_gram, fit_target, alphas)):
            weights = np.concatenate([[means[-1] - means[1:-1] @ b], b, [-1.0]])
            errors[k] += weights @ sums[s]["xtx"] @ weights / sums[s]["n"] / (len(sums) - 1)
    best = int(errors.argmin())
    write_metrics(spark, f"{work_dir(spark, 'item_sales_lasso_path')}/metrics", {
        "best_k": best + 1, "alpha": alphas[best], "test_rmse": math.sqrt(max(errors[best], 0.0)), "features": int(np.count_nonzero(found[best]))})
    return spark.createDataFrame([(k, name, alpha, float(v)) for k, (alpha, b) in enumerate(zip(alphas, found), 1) for name, v in zip(names, b)], schema)
