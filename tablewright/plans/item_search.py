"""Search of boosted-tree settings for item sales, and the forecast of the best one."""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.boosting import boost, cells, fit_bins, squared_errors
from tablewright.operators.callables import apply_groups, map_column
from tablewright.operators.learn import parallel_map
from tablewright.plans.item_models import HOLDOUT
from tablewright.plans.items import items, row_key
from tablewright.session import work_dir
from tablewright.sources.tables import write_csv, write_metrics, write_table

NUMBERS = {"item_mrp": 64, "item_visibility": 8}
LEVELS = ["outlet_identifier", "outlet_type", "item_type"]
REPEATS = 5
MIN_LEAF, N_TREES, RATES, DEPTHS = (35, 50, 70), (70, 80, 90), (0.07, 0.08, 0.09), (2, 3, 4)
SETTINGS = ["min_leaf", "learning_rate", "max_depth"]


def _features(df: DataFrame) -> DataFrame:
    """A display share of 0 means that it is unknown."""
    return df.withColumn("item_visibility", F.when(F.col("item_visibility") != 0, F.col("item_visibility"))).withColumn(
        "y", F.col("item_outlet_sales").cast("double"))


def _held_out_errors(group: pd.DataFrame) -> pd.DataFrame:
    """Mean squared error on held-out cells after each number of trees; NaN where a side has no rows."""
    setting = group.iloc[0]
    fit, held = group[~group["held"]], group[group["held"]]
    errors = dict.fromkeys(N_TREES, np.nan)
    if len(fit) and len(held):
        model = boost(fit, max(N_TREES), setting["learning_rate"], setting["max_depth"], setting["min_leaf"])
        stages = model.stages(np.stack(held["x"].to_numpy()).astype(np.int64), N_TREES)
        errors = {n: squared_errors(held, predicted) / held["n"].sum() for n, predicted in stages.items()}
    return pd.DataFrame([{**{c: setting[c] for c in SETTINGS}, "n_trees": n, "mse": e} for n, e in errors.items()])


def search_errors(labelled: DataFrame) -> DataFrame:
    """One row per setting with its ``rmse`` over five repeated holdouts. An ensemble of 90 trees also gives the results for fewer."""
    def repeat_cells(repeat: int) -> DataFrame:
        drawn = labelled.withColumn("held", unit_hash(F.concat(row_key(), F.lit(f"|{repeat}"))) < HOLDOUT)
        return cells(drawn, fit_bins(drawn.where(~F.col("held")), NUMBERS, LEVELS, "y"), "y", ["held"]).withColumn("repeat", F.lit(repeat))

    every = reduce(DataFrame.union, parallel_map(repeat_cells, range(1, REPEATS + 1), workers=REPEATS))
    every = write_table(every, f"{work_dir(labelled.sparkSession, 'boosting-cells')}/cells")
    settings = [F.struct(F.lit(m).alias("min_leaf"), F.lit(r).alias("learning_rate"), F.lit(d).alias("max_depth"))
                for m in MIN_LEAF for r in RATES for d in DEPTHS]
    each = every.select("*", F.inline(F.array(*settings)))
    # A group holds the cells of one repeat, whose number the bins bound.
    errors = apply_groups(each, ["repeat", *SETTINGS], _held_out_errors, "min_leaf int, learning_rate double, max_depth int, n_trees int, mse double")
    return errors.groupBy("min_leaf", "n_trees", "learning_rate", "max_depth").agg(F.sqrt(F.avg(F.nanvl("mse", F.lit(None)))).alias("rmse"))


def item_sales_boosting_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of 81 settings of boosted trees, the best one marked.

    The best setting is refitted on all labelled rows. Its trees and bins, a forecast for every test row and its fit on
    the labelled rows are written.
    """
    raw = _features(items(spark, root))
    labelled = raw.where("split = 'train' AND y IS NOT NULL").cache()
    out_dir = work_dir(spark, "item_sales_boosting_grid_search")
    # Settings that give the same trees differ by rounding only.
    order = Window.orderBy(F.round("rmse", 6).asc_nulls_last(), "max_depth", "n_trees", "learning_rate", F.desc("min_leaf"))
    found = write_table(search_errors(labelled).withColumn("best", F.row_number().over(order) == 1), f"{out_dir}/settings")   # 81 rows

    best = found.where("best").first()
    if best:
        bins = fit_bins(labelled, NUMBERS, LEVELS, "y")
        known = cells(labelled, bins, "y").toPandas()   # bounded by the bins
        model = boost(known, best["n_trees"], best["learning_rate"], best["max_depth"], best["min_leaf"])
        final = [best["n_trees"]]
        state = {"bins": vars(bins), "start": model.start, "rate": model.rate, "trees": [[s, v.tolist()] for s, v in model.trees]}
        write_table(spark.createDataFrame([(json.dumps(state),)], "model string"), f"{out_dir}/model")
        predict = lambda x: pd.Series(model.stages(np.stack(x.to_numpy()).astype(np.int64), final)[final[0]] if len(x) else [], dtype=float)
        test = raw.where("split = 'test'").select("item_identifier", "outlet_identifier", F.array(*map(bins.of, bins.columns)).alias("x"))
        write_csv(map_column(test, "x", predict, "double", "item_outlet_sales"), f"{out_dir}/forecast_csv",
                  ["item_identifier", "outlet_identifier", "item_outlet_sales"])
        error = squared_errors(known, model.stages(np.stack(known["x"].to_numpy()).astype(np.int64), final)[final[0]])
        spread = known["ss"].sum() - known["s"].sum() ** 2 / known["n"].sum()
        write_metrics(spark, f"{out_dir}/metrics", {"rmse": (error / known["n"].sum()) ** 0.5, "r2": 1 - error / spread if spread else None})
    labelled.unpersist()
    return found
