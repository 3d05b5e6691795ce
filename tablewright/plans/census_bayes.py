"""Naive Bayes for census income on folded levels, bins, flags and weeks worked, and a comparison
of ways to balance the rare high-income class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.features import right_closed_bins, zero_flag
from tablewright.functions.hashing import sql_unit_hash, unit_hash
from tablewright.operators import evaluate
from tablewright.operators.bayes import fit_mixed_naive_bayes, score_mixed_naive_bayes
from tablewright.operators.nearest import nearest_rows
from tablewright.operators.ordering import bucket_count, hash_bucket, ordered_positions
from tablewright.plans.census import (AGE_EDGES, AGE_LABELS, MONEY_COLS, NUMERIC_COLS, STRING_COLS, census, income_label,
                                      trimmed_strings)
from tablewright.plans.census_models import SMOTE_NEIGHBOURS, between_parents
from tablewright.session import work_dir
from tablewright.sources.tables import write_metrics, write_table

BINNED = ["age_band", *[f"{c}_flag" for c in MONEY_COLS]]
FEATURES = [*STRING_COLS, *BINNED]
NUMBERS = ["weeks_worked_in_year"]
FOLDS = 10
UNDERSAMPLING_RATE, REPLICATION, SYNTHETIC_COPIES = 0.1, 15, 4


def binned(df: DataFrame) -> DataFrame:
    """Add the age band and a zero flag per money column."""
    return df.withColumns({"age_band": right_closed_bins("age", AGE_EDGES, AGE_LABELS), **{f"{c}_flag": zero_flag(c) for c in MONEY_COLS}})


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return binned(trimmed_strings(census(spark, root))).withColumn("label", income_label())


def income_mixed_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Log odds and class of every test record from levels and weeks worked together.

    Writes the confusion matrix of the test records with precision, recall and F1, high income positive.
    """
    df = labelled(spark, root)
    models = fit_mixed_naive_bayes(df.where("split = 'train'"), "label", STRING_COLS, BINNED, NUMBERS)
    scored = score_mixed_naive_bayes(df.where("split = 'test'"), models, FEATURES, NUMBERS)
    out_dir = work_dir(spark, "income_mixed_naive_bayes")
    scored = write_table(scored.select("record_id", "label", "log_odds", "prediction"), f"{out_dir}/predictions")
    write_table(evaluate.confusion_matrix(scored, "label", "prediction", [0, 1]), f"{out_dir}/confusion")
    found = evaluate.classification_metrics(scored, "label", "prediction", 1).first()
    write_metrics(spark, f"{out_dir}/metrics", {k: found[k] for k in ("accuracy", "precision", "recall", "f1")})
    return scored.select("record_id", "log_odds", "prediction")


def synthetic_records(train: DataFrame) -> DataFrame:
    """For each fold ``held``: four records per high-income row of the other folds, each on the way to one of its three
    nearest high-income rows there. Distances are between numbers standardised on the same rows."""
    minority = train.where("label = 1").cache()
    others = minority.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("held <> fold")
    stats = others.groupBy("held").agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_COLS], *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_COLS])
    scaled = [F.coalesce(F.try_divide(F.col(c) - F.col(f"m_{c}"), F.col(f"s_{c}")), F.lit(0.0)) for c in NUMERIC_COLS]
    points = others.join(F.broadcast(stats), "held").select("held", "record_id", F.array(*scaled).alias("vector"))   # one row per fold
    near = nearest_rows(points, points, SMOTE_NEIGHBOURS, query_id="record_id", corpus_id="record_id", group_by="held", exclude_self=True)
    near = near.groupBy("held", "record_id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("near"))   # three at most
    draw = lambda use: unit_hash(F.concat_ws(":", "record_id", "copy", "held", F.lit(use)))
    copies = near.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(SYNTHETIC_COPIES)))).withColumns({
        "neighbour_id": F.get("near", F.floor(draw("neighbour") * F.size("near")).cast("int"))["neighbour_id"],
        "gap": draw("gap"), "_side": draw("side") < 0.5}).drop("near")
    return binned(between_parents(copies, minority, ["held"]))


def income_resampling_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated naive Bayes after no resampling, undersampling, replication and synthetic records.

    The models of all ten folds and treatments come from one pass over the train rows; only the synthetic records are
    counted apart. Each fold is scored as it stands.
    """
    df = labelled(spark, root).where("split = 'train'").withColumn("u", unit_hash("record_id"))
    placed = ordered_positions(df, ["u", "record_id"], partition_by=["label"], bucket=hash_bucket("u", bucket_count(df)))
    train = write_table(placed.withColumn("fold", ((F.col("position") - 1) % FOLDS).cast("int")),
                        f"{work_dir(spark, 'income_resampling_comparison')}/folds")
    weights = {"none": F.lit(1), "under": ((F.col("label") == 1) | (F.col("u") < UNDERSAMPLING_RATE)).cast("int"),
               "over": F.when(F.col("label") == 1, REPLICATION).otherwise(1)}
    models = fit_mixed_naive_bayes(train, "label", STRING_COLS, BINNED, NUMBERS, fold="fold", weights=weights,
                                   extra=("smote", synthetic_records(train)))
    scored = score_mixed_naive_bayes(train, models, FEATURES, NUMBERS, fold="fold")
    hit = lambda truth, said: F.count_if((F.col("label") == truth) & (F.col("prediction") == said))
    counts = scored.groupBy("treatment", "fold").agg(hit(1, 1).alias("tp"), hit(0, 1).alias("fp"), hit(0, 0).alias("tn"), hit(1, 0).alias("fn"))
    rate = lambda part, *whole: F.avg(F.try_divide(F.col(part), sum(map(F.col, whole), F.lit(0))))
    return counts.withColumn("right", F.col("tp") + F.col("tn")).groupBy("treatment").agg(
        rate("right", "tp", "tn", "fp", "fn").alias("accuracy"), rate("tp", "tp", "fn").alias("tpr"), rate("tn", "tn", "fp").alias("tnr"),
        rate("fp", "tn", "fp").alias("fpr"), F.avg("fp").alias("fp"), F.avg("fn").alias("fn"))


# ---------------------------------------------------------------- the same results in SQL

def _features_sql() -> str:
    band = ("CASE WHEN age >= 0 AND age <= 30 THEN 'young' WHEN age > 30 AND age <= 60 THEN 'adult' "
            "WHEN age > 60 AND age <= 90 THEN 'old' END AS age_band")
    flags = ", ".join(f"CASE WHEN {c} = 0 THEN 'Zero' WHEN {c} IS NOT NULL THEN 'MoreThanZero' END AS {c}_flag" for c in MONEY_COLS)
    return (f"SELECT record_id, split, CASE trim(income_level) WHEN '-50000' THEN 0 ELSE 1 END AS y, weeks_worked_in_year AS weeks, "
            f"{', '.join(f'trim({c}) AS {c}' for c in STRING_COLS)}, {band}, {flags} FROM census_income")


def _bayes_sql(model_rows: str, scored_rows: str) -> str:
    """CTEs up to ``scored`` (m, t, record_id, y, log_odds): ``model_rows`` has (m, t, w) and ``scored_rows`` m beside the features.

    m tells apart the sets of rows that models are fitted on, t the treatments, w how often a row counts.
    """
    listed = ", ".join(FEATURES)
    folded = ", ".join(f"'{c}'" for c in STRING_COLS)
    return f"""
fit_rows AS ({model_rows}), score_rows AS ({scored_rows}),
sizes AS (SELECT m, t, count(*) AS n, sum(w) FILTER (WHERE y = 1) AS n1, sum(w) FILTER (WHERE y = 0) AS n0 FROM fit_rows GROUP BY ALL),
fit_long AS (UNPIVOT fit_rows ON {listed} INTO NAME col VALUE raw),
kept AS (SELECT m, t, col, raw FROM fit_long JOIN sizes USING (m, t) GROUP BY m, t, col, raw, n HAVING count(*) >= 0.05 * n OR col NOT IN ({folded})),
fit_levels AS (SELECT f.*, CASE WHEN k.raw IS NULL THEN 'Other' ELSE f.raw END AS lv FROM fit_long f LEFT JOIN kept k USING (m, t, col, raw)),
per_column AS (SELECT m, t, col, count(DISTINCT lv) AS l, coalesce(sum(w) FILTER (WHERE y = 1), 0) AS c1,
  coalesce(sum(w) FILTER (WHERE y = 0), 0) AS c0 FROM fit_levels GROUP BY ALL),
per_level AS (SELECT m, t, col, lv, coalesce(sum(w) FILTER (WHERE y = 1), 0) AS k1, coalesce(sum(w) FILTER (WHERE y = 0), 0) AS k0
  FROM fit_levels GROUP BY ALL),
score_long AS (SELECT s.*, t FROM (UNPIVOT score_rows ON {listed} INTO NAME col VALUE raw) s JOIN sizes USING (m)),
score_levels AS (SELECT s.*, CASE WHEN k.raw IS NULL AND s.col IN ({folded}) THEN 'Other' ELSE s.raw END AS lv
  FROM score_long s LEFT JOIN kept k USING (m, t, col, raw)),
level_odds AS (SELECT m, t, record_id, sum(ln((coalesce(k1, 0) + 1) / (c1 + l)) - ln((coalesce(k0, 0) + 1) / (c0 + l))) AS odds
  FROM score_levels JOIN per_column USING (m, t, col) LEFT JOIN per_level USING (m, t, col, lv) GROUP BY ALL),
repeated AS (SELECT m, t, y, weeks, unnest(range(w::BIGINT)) FROM fit_rows WHERE weeks IS NOT NULL),
normal AS (SELECT m, t, y, avg(weeks) AS mean, coalesce(nullif(stddev_samp(weeks), 0), 0.001) AS sd FROM repeated GROUP BY ALL),
scored AS (SELECT s.m, z.t, s.record_id, s.y, CASE WHEN n1 > 0 AND n0 > 0 THEN ln(n1 / n0) + coalesce(odds, 0) + coalesce(
    -ln(a.sd) - ((s.weeks - a.mean) / a.sd) ** 2 / 2 + ln(b.sd) + ((s.weeks - b.mean) / b.sd) ** 2 / 2, 0) END AS log_odds,
    coalesce(n1, 0) > 0 AS has_1
  FROM score_rows s JOIN sizes z USING (m) LEFT JOIN level_odds o ON o.m = s.m AND o.t = z.t AND o.record_id = s.record_id
  LEFT JOIN normal a ON a.m = s.m AND a.t = z.t AND a.y = 1 LEFT JOIN normal b ON b.m = s.m AND b.t = z.t AND b.y = 0)"""


INCOME_MIXED_NAIVE_BAYES_SQL = (
    f"WITH feats AS ({_features_sql()}), "
    + _bayes_sql("SELECT 0 AS m, 'none' AS t, 1 AS w, * FROM feats WHERE split = 'train'", "SELECT 0 AS m, * FROM feats WHERE split = 'test'")
    + " SELECT record_id, log_odds, CASE WHEN log_odds IS NULL THEN has_1::INT ELSE (log_odds > 0)::INT END AS prediction FROM scored")

#: All treatments but the synthetic records, whose draws SQL does not repeat.
INCOME_RESAMPLING_COMPARISON_SQL = (
    f"WITH feats AS ({_features_sql()}), drawn AS (SELECT *, {sql_unit_hash('record_id::VARCHAR')} AS u FROM feats WHERE split = 'train'), "
    f"folds AS (SELECT *, (row_number() OVER (PARTITION BY y ORDER BY u, record_id) - 1) % {FOLDS} AS fold FROM drawn), "
    f"treatments AS (SELECT unnest(['none', 'under', 'over']) AS t), helds AS (SELECT DISTINCT fold AS m FROM folds), "
    + _bayes_sql(f"SELECT m, t, CASE WHEN t = 'under' AND y = 0 AND u >= {UNDERSAMPLING_RATE} THEN 0 WHEN t = 'over' AND y = 1 THEN {REPLICATION} "
                 "ELSE 1 END AS w, f.* FROM folds f JOIN helds ON fold <> m CROSS JOIN treatments", "SELECT fold AS m, * FROM folds")
    + """, counts AS (SELECT t, m, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
  count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn
  FROM (SELECT *, CASE WHEN log_odds IS NULL THEN has_1::INT ELSE (log_odds > 0)::INT END AS p FROM scored) GROUP BY ALL)
SELECT t AS treatment, avg((tp + tn) / (tp + tn + fp + fn)) AS accuracy, avg(tp / nullif(tp + fn, 0)) AS tpr, avg(tn / nullif(tn + fp, 0)) AS tnr,
  avg(fp / nullif(tn + fp, 0)) AS fpr, avg(fp) AS fp, avg(fn) AS fn FROM counts GROUP BY t""")
