"""Training-log jobs: per-epoch loss and accuracy from batch logs, with the best epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Per (run, epoch): row-weighted train and validation loss, accuracy, and the run's
    best epoch (first lowest validation loss). A batch logged twice counts once, by
    its latest log line."""
    log = read_table(spark, root, "training_log")
    keys = ["run_id", "epoch", "phase", "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct("n_rows", "loss", "n_correct"), "logged_at").alias("r"))
    latest = latest.select(*keys, "r.*")
    has_loss = F.col("loss").isNotNull()
    phase = latest.groupBy("run_id", "epoch", "phase").agg(
        (F.sum(F.when(has_loss, F.col("loss") * F.col("n_rows"))) / F.sum(F.when(has_loss, F.col("n_rows"))))
        .alias("loss"),
        (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"))
    wide = phase.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("phase") == "train", F.col("loss"))).alias("train_loss"),
        F.max(F.when(F.col("phase") == "val", F.col("loss"))).alias("val_loss"),
        F.max(F.when(F.col("phase") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("phase") == "val", F.col("accuracy"))).alias("val_accuracy"))
    best = wide.where(F.col("val_loss").isNotNull()).groupBy("run_id").agg(
        F.min_by("epoch", F.struct("val_loss", "epoch")).alias("_best"))
    out = wide.join(best, "run_id", "left")
    return out.select("run_id", F.col("epoch").cast("int"), "train_loss", "val_loss", "train_accuracy", "val_accuracy",
                      F.coalesce(F.col("epoch") == F.col("_best"), F.lit(False)).alias("best"))


TRAINING_HISTORY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, phase, batch ORDER BY logged_at DESC) AS rk
                          FROM training_log) WHERE rk = 1),
p AS (SELECT run_id, epoch, phase, sum(loss * n_rows) FILTER (WHERE loss IS NOT NULL) / sum(n_rows) FILTER (WHERE loss IS NOT NULL) AS loss,
             sum(n_correct) / sum(n_rows) AS accuracy FROM l GROUP BY ALL),
w AS (SELECT run_id, epoch, max(loss) FILTER (WHERE phase = 'train') AS train_loss, max(loss) FILTER (WHERE phase = 'val') AS val_loss,
             max(accuracy) FILTER (WHERE phase = 'train') AS train_accuracy, max(accuracy) FILTER (WHERE phase = 'val') AS val_accuracy
      FROM p GROUP BY ALL),
b AS (SELECT run_id, arg_min(epoch, (val_loss, epoch)) AS best_epoch FROM w WHERE val_loss IS NOT NULL GROUP BY 1)
SELECT w.run_id, w.epoch::INT AS epoch, train_loss, val_loss, train_accuracy, val_accuracy,
  coalesce(w.epoch = b.best_epoch, false) AS best FROM w LEFT JOIN b USING (run_id)
"""
