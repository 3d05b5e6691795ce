"""Evaluation over any table of labels and scores: one aggregate pass per metric set.

Ratios with a zero denominator are NULL (``try_divide``), never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import running_totals


def _d(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MSE, RMSE and R^2 = 1 - SSE / SST (SST about the mean of the scored rows; NULL when 0)."""
    rows = df.where(F.col(label).isNotNull())
    err = F.col(label) - F.col(prediction)
    one = rows.agg(F.count("*").alias("n"), F.avg(err * err).alias("mse"), F.sum(err * err).alias("_sse"),
                   (F.var_pop(label) * F.count("*")).alias("_sst"))
    return one.select("n", "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - _d(F.col("_sse"), F.when(F.col("_sst") != 0, F.col("_sst")))).alias("r2"))


def rmse(df: DataFrame, label: str, prediction: str) -> float:
    """RMSE as a number (one small action)."""
    r = df.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)).alias("r")).collect()[0]["r"]
    return float(r) if r is not None else float("nan")


def confusion_matrix(df: DataFrame, truth: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    """Counts per (truth, prediction) for every pair of ``classes``, zeros included."""
    aggs = [F.count_if((F.col(truth) == t) & (F.col(prediction) == p)).alias(f"c_{i}_{j}")
            for i, t in enumerate(classes) for j, p in enumerate(classes)]
    one = df.agg(*aggs)
    cells = [F.struct(F.lit(t).cast("int").alias("truth"), F.lit(p).cast("int").alias(prediction),
                      F.col(f"c_{i}_{j}").alias("n"))
             for i, t in enumerate(classes) for j, p in enumerate(classes)]
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _rates(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    precision = _d(tp, tp + fp)
    recall = _d(tp, tp + fn)
    return {
        "accuracy": _d(tp + tn, tp + tn + fp + fn),
        "precision": precision,
        "recall": recall,
        "f1": F.try_divide(2 * precision * recall, precision + recall),
        "tnr": _d(tn, tn + fp),
        "fpr": _d(fp, fp + tn),
    }


def classification_metrics(df: DataFrame, truth: str, prediction: str, positive=1) -> DataFrame:
    """Accuracy, precision, recall (= TPR), F1, TNR, FPR and the four counts for one positive class."""
    t, p = F.col(truth) == F.lit(positive), F.col(prediction) == F.lit(positive)
    one = df.agg(F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
                 F.count_if(~t & ~p).alias("tn"), F.count_if(t & ~p).alias("fn"))
    rates = _rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return one.select(*[v.alias(k) for k, v in rates.items()], "tp", "fp", "tn", "fn")


def accuracy(df: DataFrame, truth: str, prediction: str) -> float:
    r = df.agg(F.avg((F.col(truth) == F.col(prediction)).cast("double")).alias("a")).collect()[0]["a"]
    return float(r) if r is not None else float("nan")


def log_loss(df: DataFrame, truth: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """n and mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    y = F.col(truth).cast("double")
    return df.agg(F.count("*").alias("n"), F.avg(-(y * F.ln(p) + (1 - y) * F.ln(1 - p))).alias("log_loss"))


def categorical_log_loss(df: DataFrame, truth: str, probs: str, eps: float = 1e-15) -> DataFrame:
    """n and mean of -ln p[true class] over rows, with ``probs`` an array of class probabilities
    indexed by the integer class in ``truth``, clipped to [eps, 1 - eps]."""
    p = F.element_at(F.col(probs), F.col(truth).cast("int") + 1)
    p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.count("*").alias("n"), F.avg(-F.ln(p)).alias("log_loss"))


def roc_points(df: DataFrame, truth: str, score: str) -> DataFrame:
    """One ROC / PR point per distinct score t (predict 1 when score >= t) and the AUC.

    Counts are aggregated per distinct score, then accumulated from the top
    score down with bucketed running totals (no single-partition window). The
    area adds one trapezoid per point between it and the previous one, starting
    from (0, 0); the lowest threshold is (1, 1). One class absent gives NULL AUC.
    """
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).alias("pos"), F.count_if(F.col(truth) != 1).alias("neg"))
    cum = running_totals(per, [F.col("threshold").desc()], {"tp": "pos", "fp": "neg"})
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    P, N = F.lit(tot["P"] or 0), F.lit(tot["N"] or 0)
    pts = cum.select(
        "threshold", _d(F.col("tp"), P).alias("tpr"), _d(F.col("fp"), N).alias("fpr"),
        _d(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        (_d(F.col("neg"), N) * _d(2 * F.col("tp") - F.col("pos"), 2 * P)).alias("_area"))
    auc = pts.agg(F.sum("_area").alias("a")).collect()[0]["a"] if tot["P"] and tot["N"] else None
    return pts.withColumn("auc", F.lit(auc).cast("double")).drop("_area")


def threshold_sweep(df: DataFrame, truth: str, prob: str, cutoffs: Sequence[float]) -> DataFrame:
    """Accuracy, precision, recall and F1 at each cutoff, predicting 1 when prob > cutoff.

    One aggregate with four counts per cutoff; the cutoff list never meets the
    data in a join.
    """
    t = F.col(truth) == 1
    aggs = []
    for i, c in enumerate(cutoffs):
        p = F.col(prob) > F.lit(c)
        aggs += [F.count_if(t & p).alias(f"tp{i}"), F.count_if(~t & p).alias(f"fp{i}"),
                 F.count_if(~t & ~p).alias(f"tn{i}"), F.count_if(t & ~p).alias(f"fn{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cutoffs):
        r = _rates(F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"tn{i}"), F.col(f"fn{i}"))
        rows.append(F.struct(F.lit(float(c)).alias("cutoff"), r["accuracy"].alias("accuracy"),
                             r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
