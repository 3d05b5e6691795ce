"""Census income jobs: ingest, binning, level folding, profiling, a fixed-score evaluation
suite, resampling, feature selection and categorical naive Bayes.

Every job takes ``(spark, root)`` where ``root`` holds ``census_income.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.features import right_closed_bins, zero_flag
from tablewright.functions.hashing import sql_unit_hash, unit_hash
from tablewright.operators import evaluate, profile
from tablewright.operators.clean import apply_rare_levels, fit_rare_levels
from tablewright.operators.relational import compare_levels
from tablewright.operators.sampling import oversample, undersample
from tablewright.operators.selection import information_gain
from tablewright.session import work_dir
from tablewright.sources.tables import read_table, write_table

STRING_COLS = ["class_of_worker", "education", "marital_status", "state_of_previous_residence",
               "migration_code_change_in_msa"]
MONEY_COLS = ["wage_per_hour", "capital_gains", "capital_losses", "dividend_from_stocks"]
NUMERIC_COLS = ["age", *MONEY_COLS, "weeks_worked_in_year"]
# The census missing-value token (after trimming).
MISSING_TOKEN = "?"
# Label text of the two income classes (after trimming).
LOW_INCOME, HIGH_INCOME = "-50000", "50000+."
AGE_EDGES, AGE_LABELS = [0, 30, 60, 90], ["young", "adult", "old"]


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_income")


def income_label() -> F.Column:
    """0 for the low-income class, 1 otherwise."""
    return F.when(F.trim("income_level") == LOW_INCOME, 0).otherwise(1).cast("int")


def trimmed_strings(df: DataFrame, cols=STRING_COLS) -> DataFrame:
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


# ---------------------------------------------------------------- ingest

def census_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed census table: trimmed strings, '?' as NULL, a 0/1 label; bad records quarantined.

    A record is quarantined when its label text is neither class, a numeric
    value is negative or age exceeds 120. Typed and quarantine tables are
    written; the typed table is returned.
    """
    raw = census(spark, root)
    strings = {c: F.when(F.trim(c) == MISSING_TOKEN, F.lit(None)).otherwise(F.trim(c)) for c in STRING_COLS}
    lab = F.trim("income_level")
    reason = (F.when(~lab.isin(LOW_INCOME, HIGH_INCOME) | lab.isNull(), F.lit("unknown label"))
              .when(F.greatest(*[F.col(c) < 0 for c in NUMERIC_COLS]), F.lit("negative value"))
              .when(F.col("age") > 120, F.lit("age above 120")))
    typed = raw.withColumns(strings).withColumns({
        "label": F.when(lab == LOW_INCOME, 0).when(lab == HIGH_INCOME, 1).cast("int"),
        "_reason": reason})
    out_dir = work_dir(spark, "census_ingest")
    typed = write_table(typed, f"{out_dir}/staged")
    write_table(typed.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason")),
                f"{out_dir}/quarantine")
    good = typed.where(F.col("_reason").isNull()).select(
        "record_id", "age", *STRING_COLS, *MONEY_COLS, "weeks_worked_in_year", "label", "split")
    return write_table(good, f"{out_dir}/typed")


CENSUS_INGEST_SQL = """
SELECT record_id, age,
  nullif(trim(class_of_worker), '?') AS class_of_worker, nullif(trim(education), '?') AS education,
  nullif(trim(marital_status), '?') AS marital_status,
  nullif(trim(state_of_previous_residence), '?') AS state_of_previous_residence,
  nullif(trim(migration_code_change_in_msa), '?') AS migration_code_change_in_msa,
  wage_per_hour, capital_gains, capital_losses, dividend_from_stocks, weeks_worked_in_year,
  CASE trim(income_level) WHEN '-50000' THEN 0 ELSE 1 END AS label, split
FROM census_income
WHERE trim(income_level) IN ('-50000', '50000+.')
  AND age >= 0 AND wage_per_hour >= 0 AND capital_gains >= 0 AND capital_losses >= 0
  AND dividend_from_stocks >= 0 AND weeks_worked_in_year >= 0 AND age <= 120
"""


# ---------------------------------------------------------------- bins and folding

def census_bins(spark: SparkSession, root: str) -> DataFrame:
    """Age bands (right-closed 0/30/60/90) and Zero / MoreThanZero flags of money columns."""
    df = census(spark, root)
    return df.select("record_id",
                     right_closed_bins("age", AGE_EDGES, AGE_LABELS).alias("age_band"),
                     *[zero_flag(c).alias(f"{c}_flag") for c in MONEY_COLS])


CENSUS_BINS_SQL = """
SELECT record_id,
  CASE WHEN age >= 0 AND age <= 30 THEN 'young' WHEN age > 30 AND age <= 60 THEN 'adult'
       WHEN age > 60 AND age <= 90 THEN 'old' END AS age_band,
  CASE WHEN wage_per_hour IS NULL THEN NULL WHEN wage_per_hour = 0 THEN 'Zero' ELSE 'MoreThanZero' END AS wage_per_hour_flag,
  CASE WHEN capital_gains IS NULL THEN NULL WHEN capital_gains = 0 THEN 'Zero' ELSE 'MoreThanZero' END AS capital_gains_flag,
  CASE WHEN capital_losses IS NULL THEN NULL WHEN capital_losses = 0 THEN 'Zero' ELSE 'MoreThanZero' END AS capital_losses_flag,
  CASE WHEN dividend_from_stocks IS NULL THEN NULL WHEN dividend_from_stocks = 0 THEN 'Zero' ELSE 'MoreThanZero' END AS dividend_from_stocks_flag
FROM census_income
"""


def rare_level_folding(spark: SparkSession, root: str) -> DataFrame:
    """Levels under 5% of train rows (or absent from train) become 'Other', fitted on train."""
    df = trimmed_strings(census(spark, root))
    kept = fit_rare_levels(df.where(F.col("split") == "train"), STRING_COLS, min_share=0.05)
    return apply_rare_levels(df, kept).select("record_id", *STRING_COLS)


def _rare_sql(c: str) -> str:
    return (f"CASE WHEN trim({c}) IN (SELECT trim({c}) FROM census_income WHERE split = 'train' "
            f"GROUP BY 1 HAVING count(*) >= 0.05 * (SELECT count(*) FROM census_income WHERE split = 'train')) "
            f"THEN trim({c}) ELSE 'Other' END AS {c}")


RARE_LEVEL_FOLDING_SQL = ("SELECT record_id, " + ", ".join(_rare_sql(c) for c in STRING_COLS)
                          + " FROM census_income")


# ---------------------------------------------------------------- profiling

def sparse_column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Missing share per column ('?' or NULL); keep columns strictly below 5%."""
    df = census(spark, root)
    cols = [c for c in df.columns if c not in ("record_id", "split")]
    prof = profile.missing_profile(df, cols, blank_strings=False, tokens=[MISSING_TOKEN])
    return prof.select("column", F.col("share").alias("missing_share"), (F.col("share") < 0.05).alias("kept"))


def _missing_sql(c: str, string: bool) -> str:
    cond = f"{c} IS NULL OR trim({c}) = '?'" if string else f"{c} IS NULL"
    return (f"SELECT '{c}' AS column, count(*) FILTER (WHERE {cond}) / count(*) AS missing_share, "
            f"count(*) FILTER (WHERE {cond}) / count(*) < 0.05 AS kept FROM census_income")


SPARSE_COLUMN_DROP_SQL = " UNION ALL ".join(
    [_missing_sql(c, False) for c in ["age"]] + [_missing_sql(c, True) for c in STRING_COLS]
    + [_missing_sql(c, False) for c in MONEY_COLS + ["weeks_worked_in_year"]] + [_missing_sql("income_level", True)])


def strong_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of numeric columns with |Pearson r| >= 0.5; constant columns skipped."""
    pairs = profile.correlation_pairs(census(spark, root), NUMERIC_COLS)
    return pairs.where(F.abs("r") >= 0.5)


def _corr_sql() -> str:
    cols = sorted(NUMERIC_COLS)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, covar_samp({a}, {b}) / "
                         f"nullif(stddev_samp({a}) * stddev_samp({b}), 0) AS r FROM census_income")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE abs(r) >= 0.5"


STRONG_CORRELATIONS_SQL = _corr_sql()


def train_test_level_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Level counts of the category columns in train and test, flagging one-sided levels."""
    return compare_levels(trimmed_strings(census(spark, root)), STRING_COLS)


TRAIN_TEST_LEVEL_COMPARISON_SQL = 'SELECT "column", level, n_train, n_test, (n_train = 0) != (n_test = 0) AS one_sided FROM (' + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column, trim({c}) AS level, count(*) FILTER (WHERE split = 'train') AS n_train, "
        f"count(*) FILTER (WHERE split = 'test') AS n_test FROM census_income GROUP BY 2" for c in STRING_COLS) + ")"


def constant_feature_drop(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL values of each column over train rows; single-valued columns are constant."""
    df = census(spark, root).where(F.col("split") == "train")
    cols = [c for c in df.columns if c not in ("record_id", "split")]
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    base = df.select(*[(F.trim(c) if c in strings else F.col(c).cast("string")).alias(c) for c in cols])
    long = base.unpivot([], cols, "column", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.lit(1).alias("_one")).groupBy("column").agg(
        F.count("*").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(counts, "column", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    return out.withColumn("constant", F.col("n_distinct") <= 1)


def _distinct_sql(c: str, string: bool) -> str:
    v = f"trim({c})" if string else c
    return (f"SELECT '{c}' AS column, count(DISTINCT {v}) AS n_distinct, count(DISTINCT {v}) <= 1 AS constant "
            f"FROM census_income WHERE split = 'train'")


CONSTANT_FEATURE_DROP_SQL = " UNION ALL ".join(
    [_distinct_sql("age", False)] + [_distinct_sql(c, True) for c in STRING_COLS]
    + [_distinct_sql(c, False) for c in MONEY_COLS + ["weeks_worked_in_year"]] + [_distinct_sql("income_level", True)])


# ---------------------------------------------------------------- fixed-score evaluation

def scored_train(spark: SparkSession, root: str) -> DataFrame:
    """Train rows with the capital-based score s = g / (1 + g), g = gains + dividends, and the label."""
    df = census(spark, root).where(F.col("split") == "train")
    g = F.col("capital_gains") + F.col("dividend_from_stocks")
    return df.select("record_id", income_label().alias("label"),
                     F.try_divide(g.cast("double"), (g + 1).cast("double")).alias("score"))


SCORE_SQL = """
WITH scored AS (
  SELECT record_id, CASE WHEN trim(income_level) = '-50000' THEN 0 ELSE 1 END AS label,
         (capital_gains + dividend_from_stocks)::DOUBLE / (1 + capital_gains + dividend_from_stocks) AS score
  FROM census_income WHERE split = 'train')
"""


def income_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Records per (truth, prediction) of the capital score at 0.5, all four cells."""
    s = scored_train(spark, root).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    return evaluate.confusion_matrix(s, "label", "prediction", classes=[0, 1]) \
        .withColumnRenamed("prediction", "predicted")


INCOME_CONFUSION_MATRIX_SQL = SCORE_SQL + """
SELECT t.truth, p.predicted, count(s.record_id) AS n
FROM (VALUES (0), (1)) t(truth) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.label = t.truth AND (s.score > 0.5)::INT = p.predicted
GROUP BY 1, 2
"""


def income_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1, TNR, FPR, FP and FN of the capital score at 0.5."""
    s = scored_train(spark, root).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    m = evaluate.classification_metrics(s, "label", "prediction", positive=1)
    return m.select("accuracy", "precision", "recall", "f1", "tnr", "fpr", "fp", "fn")


_COUNTS_SQL = """
, c AS (SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
               count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn
        FROM (SELECT label, (score > {cut})::INT AS pred FROM scored))
"""

INCOME_CLASSIFICATION_METRICS_SQL = SCORE_SQL + _COUNTS_SQL.format(cut=0.5) + """
SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
  tp / nullif(tp + fn, 0) AS recall,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1,
  tn / nullif(tn + fp, 0) AS tnr, fp / nullif(fp + tn, 0) AS fpr, fp, fn FROM c
"""


def income_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean binary cross-entropy of the capital score, clipped to [1e-15, 1 - 1e-15]."""
    return evaluate.log_loss(scored_train(spark, root), "label", "score")


INCOME_LOG_LOSS_SQL = SCORE_SQL + """
SELECT count(*) AS n, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss
FROM (SELECT label, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored)
"""


def income_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC / PR points at every distinct score (predict 1 when score >= t) and the trapezoid AUC."""
    return evaluate.roc_points(scored_train(spark, root), "label", "score")


INCOME_ROC_CURVE_SQL = SCORE_SQL + """
, per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
          FROM scored GROUP BY score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per),
cum AS (SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM per),
pts AS (SELECT score AS threshold, tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr, tp / nullif(tp + fp, 0) AS precision,
        (neg / nullif(n, 0)) * (2 * tp - pos) / (2 * nullif(p, 0)) AS area FROM cum, tot)
SELECT threshold, tpr, fpr, precision, (SELECT sum(area) FROM pts) AS auc FROM pts
"""


def income_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 at cutoffs 0.1..0.8 (predict 1 strictly above)."""
    cutoffs = [round(0.1 * i, 1) for i in range(1, 9)]
    return evaluate.threshold_sweep(scored_train(spark, root), "label", "score", cutoffs)


INCOME_THRESHOLD_SWEEP_SQL = SCORE_SQL + """
, cuts AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8])::DOUBLE AS cutoff),
c AS (SELECT cutoff, count(*) FILTER (WHERE label = 1 AND score > cutoff) AS tp,
             count(*) FILTER (WHERE label = 0 AND score > cutoff) AS fp,
             count(*) FILTER (WHERE label = 0 AND NOT score > cutoff) AS tn,
             count(*) FILTER (WHERE label = 1 AND NOT score > cutoff) AS fn
      FROM cuts CROSS JOIN scored GROUP BY cutoff)
SELECT cutoff, (tp + tn) / (tp + tn + fp + fn) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
  tp / nullif(tp + fn, 0) AS recall,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1
FROM c
"""


# ---------------------------------------------------------------- resampling

def labelled_train(spark: SparkSession, root: str) -> DataFrame:
    return census(spark, root).where(F.col("split") == "train").withColumn("label", income_label())


def majority_undersample(spark: SparkSession, root: str) -> DataFrame:
    """Every high-income train record and the low-income ones with u(record_id) < 0.1."""
    kept = undersample(labelled_train(spark, root), "record_id", "label", majority=0, rate=0.1)
    return kept.select("record_id", "label")


MAJORITY_UNDERSAMPLE_SQL = f"""
SELECT record_id, label FROM (
  SELECT record_id, CASE WHEN trim(income_level) = '-50000' THEN 0 ELSE 1 END AS label FROM census_income WHERE split = 'train')
WHERE label = 1 OR {sql_unit_hash("CAST(record_id AS VARCHAR)")} < 0.1
"""


def minority_oversample(spark: SparkSession, root: str) -> DataFrame:
    """High-income train records replicated 15 times (copy 1..15); others once."""
    out = oversample(labelled_train(spark, root), "label", minority=1, rate=15)
    return out.select("record_id", "copy", "label")


MINORITY_OVERSAMPLE_SQL = """
SELECT record_id, copy, label FROM (
  SELECT record_id, CASE WHEN trim(income_level) = '-50000' THEN 0 ELSE 1 END AS label FROM census_income WHERE split = 'train') t,
  LATERAL (SELECT unnest(range(1, CASE WHEN label = 1 THEN 16 ELSE 2 END))::INT AS copy)
"""


# ---------------------------------------------------------------- selection and naive Bayes

def ig_features(df: DataFrame) -> DataFrame:
    """Features for the information-gain ranking: trimmed categories, age band, money flags, weeks."""
    return df.select(
        "record_id", income_label().alias("label"),
        *[F.trim(c).alias(c) for c in STRING_COLS],
        right_closed_bins("age", AGE_EDGES, AGE_LABELS).alias("age_band"),
        *[zero_flag(c).alias(f"{c}_flag") for c in MONEY_COLS],
        F.col("weeks_worked_in_year").cast("string").alias("weeks_worked_in_year"))


IG_FEATURES = [*STRING_COLS, "age_band", *[f"{c}_flag" for c in MONEY_COLS], "weeks_worked_in_year"]


def information_gain_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Information gain (nats) of each feature about the income class over train rows, ranked."""
    df = ig_features(census(spark, root).where(F.col("split") == "train"))
    return information_gain(df, IG_FEATURES, "label")


def _ig_sql() -> str:
    feats = {c: f"trim({c})" for c in STRING_COLS}
    feats["age_band"] = ("CASE WHEN age >= 0 AND age <= 30 THEN 'young' WHEN age > 30 AND age <= 60 THEN 'adult' "
                         "WHEN age > 60 AND age <= 90 THEN 'old' END")
    for c in MONEY_COLS:
        feats[f"{c}_flag"] = f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = 0 THEN 'Zero' ELSE 'MoreThanZero' END"
    feats["weeks_worked_in_year"] = "CAST(weeks_worked_in_year AS VARCHAR)"
    long = " UNION ALL ".join(f"SELECT '{k}' AS feature, {v} AS level, label FROM t" for k, v in feats.items())
    return f"""
WITH t AS (SELECT *, CASE WHEN trim(income_level) = '-50000' THEN 0 ELSE 1 END AS label FROM census_income WHERE split = 'train'),
cls AS (SELECT label, count(*) AS c FROM t GROUP BY label),
tot AS (SELECT sum(c) AS n FROM cls),
n AS (SELECT -sum(c / tot.n * ln(c / tot.n)) AS h, max(tot.n) AS n FROM cls, tot),
long AS ({long}),
cell AS (SELECT feature, level, label, count(*) AS c FROM long GROUP BY ALL),
lv AS (SELECT feature, level, sum(c) AS nv, -sum(c / nv_tot * ln(c / nv_tot)) AS hv FROM (
         SELECT *, sum(c) OVER (PARTITION BY feature, level) AS nv_tot FROM cell) GROUP BY feature, level),
g AS (SELECT feature, max(n.h) - sum(nv / n.n * hv) AS gain FROM lv, n GROUP BY feature)
SELECT feature, gain, row_number() OVER (ORDER BY gain DESC, feature)::INT AS rank FROM g
"""


INFORMATION_GAIN_RANKING_SQL = _ig_sql()


def census_categorical_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Laplace-smoothed categorical naive Bayes on the five category columns, fitted on
    train rows, scoring every test record with log odds of the high-income class."""
    from tablewright.operators.models import CategoricalNaiveBayes

    df = trimmed_strings(census(spark, root)).withColumn("label", income_label())
    model = CategoricalNaiveBayes(STRING_COLS, "label").fit(df.where(F.col("split") == "train"))
    scored = model.transform(df.where(F.col("split") == "test"))
    return scored.select("record_id", "log_odds", (F.col("log_odds") > 0).cast("int").alias("prediction"))


def _nb_sql() -> str:
    parts = []
    for c in STRING_COLS:
        parts.append(f"""
 (SELECT ln((coalesce(max(n1), 0) + 1) / ((SELECT n1 FROM cls) + (SELECT L FROM lv_{c})))
       - ln((coalesce(max(n0), 0) + 1) / ((SELECT n0 FROM cls) + (SELECT L FROM lv_{c})))
  FROM cnt_{c} WHERE cnt_{c}.v = trim(test.{c}))""")
    ctes = []
    for c in STRING_COLS:
        ctes.append(f"cnt_{c} AS (SELECT trim({c}) AS v, count(*) FILTER (WHERE label = 1) AS n1, "
                    f"count(*) FILTER (WHERE label = 0) AS n0 FROM tr GROUP BY 1)")
        ctes.append(f"lv_{c} AS (SELECT count(*) AS L FROM cnt_{c})")
    body = " + ".join(parts)
    return f"""
WITH tr AS (SELECT *, CASE WHEN trim(income_level) = '-50000' THEN 0 ELSE 1 END AS label FROM census_income WHERE split = 'train'),
cls AS (SELECT count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0, count(*) AS n FROM tr),
{", ".join(ctes)},
scored AS (SELECT record_id, ln((SELECT n1 FROM cls) / (SELECT n FROM cls)) - ln((SELECT n0 FROM cls) / (SELECT n FROM cls)) + {body} AS log_odds
           FROM census_income test WHERE split = 'test')
SELECT record_id, log_odds, (log_odds > 0)::INT AS prediction FROM scored
"""


CENSUS_CATEGORICAL_NAIVE_BAYES_SQL = _nb_sql()
