"""Loan application jobs: normalisation, imputation, derived features, profiling,
seeded splits and nearest-neighbour voting.

Every job takes ``(spark, root)`` where ``root`` holds ``loan_applications.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.features import annuity_instalment, cap, capitalize_first, positive_log
from tablewright.functions.hashing import sql_unit_hash, unit_hash
from tablewright.operators import profile
from tablewright.operators.clean import (add_missing_flags, apply_fill, apply_group_fill, fit_group_means,
                                         fit_modes)
from tablewright.operators.nearest import nearest_rows
from tablewright.operators.profile import exact_quantiles
from tablewright.operators.relational import join_null_safe
from tablewright.operators.sampling import holdout_split as hash_holdout
from tablewright.operators.sampling import repeated_positions
from tablewright.session import work_dir
from tablewright.sources.tables import read_table, write_table

CATEGORY_COLS = ["gender", "married", "dependents", "education", "self_employed", "property_area"]
# Annual interest rate assumed for the monthly instalment feature.
ANNUAL_RATE = 0.0835
# Caps applied to extreme incomes.
APPLICANT_INCOME_CAP, COAPPLICANT_INCOME_CAP = 40000, 20000
KNN_FEATURES = ["applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]

HOLDOUT_U = sql_unit_hash("loan_id")


def loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_applications")


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Train rows with their holdout draw ``u`` and ``part`` (fit / holdout)."""
    return hash_holdout(loans(spark, root).where(F.col("split") == "train"), "loan_id")


# ---------------------------------------------------------------- ingest

def loan_application_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Normalised applications: trimmed, capitalised categories, integer dependents, 0/1 label.

    Rows with a negative income or amount, or a credit history other than 0, 1
    or NULL, are quarantined. Both tables are written; the normalised one is returned.
    """
    raw = loans(spark, root)
    cats = {c: capitalize_first(c) for c in ["gender", "married", "self_employed", "education", "property_area"]}
    cats["education"] = F.when(F.lower(F.trim("education")) == "not graduate", F.lit("Not Graduate")) \
        .otherwise(cats["education"])
    dep = F.trim("dependents")
    out = raw.withColumns({
        **cats,
        "dependents": F.when(dep == "3+", F.lit(3)).otherwise(F.expr("try_cast(trim(dependents) AS INT)")),
        "label": F.when(F.col("loan_status") == "Y", 1).when(F.col("loan_status") == "N", 0).cast("int"),
        "_reason": F.when((F.col("applicant_income") < 0) | (F.col("coapplicant_income") < 0), F.lit("negative income"))
                    .when(F.col("loan_amount") < 0, F.lit("negative amount"))
                    .when(~F.col("credit_history").isin(0, 1), F.lit("bad credit history"))})
    out_dir = work_dir(spark, "loan_application_ingest")
    staged = write_table(out, f"{out_dir}/staged")
    write_table(staged.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason")),
                f"{out_dir}/quarantine")
    good = staged.where(F.col("_reason").isNull()).select(
        "loan_id", "gender", "married", "dependents", "education", "self_employed", "applicant_income",
        "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history", "property_area", "label", "split")
    return write_table(good, f"{out_dir}/normalised")


def _cap_sql(c: str) -> str:
    return f"nullif(upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2)), '') AS {c}"


LOAN_APPLICATION_INGEST_SQL = f"""
SELECT loan_id, {_cap_sql('gender')}, {_cap_sql('married')},
  CASE WHEN trim(dependents) = '3+' THEN 3 ELSE TRY_CAST(trim(dependents) AS INT) END AS dependents,
  CASE WHEN lower(trim(education)) = 'not graduate' THEN 'Not Graduate'
       ELSE nullif(upper(substr(trim(education), 1, 1)) || lower(substr(trim(education), 2)), '') END AS education,
  {_cap_sql('self_employed')}, applicant_income, coapplicant_income, loan_amount, loan_amount_term, credit_history,
  {_cap_sql('property_area')},
  CASE loan_status WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label, split
FROM loan_applications
WHERE NOT coalesce(applicant_income < 0, false) AND NOT coalesce(coapplicant_income < 0, false)
  AND NOT coalesce(loan_amount < 0, false)
  AND (credit_history IS NULL OR credit_history IN (0, 1))
"""


# ---------------------------------------------------------------- imputation and features

CATEGORIES = ["married", "dependents", "self_employed", "education", "property_area"]


def trimmed_categories(df: DataFrame) -> DataFrame:
    """Trimmed strings, and gender in one spelling."""
    return df.withColumns({c: F.trim(c) for c in CATEGORIES}).withColumn("gender", capitalize_first("gender"))


def normalised_categories(df: DataFrame) -> DataFrame:
    """Trimmed strings in one spelling, each word capitalised, whatever their case."""
    return trimmed_categories(df).withColumns({c: F.initcap(c) for c in CATEGORIES})


AMOUNT_BY = ["education", "property_area", "married"]
TERM_BY = [*AMOUNT_BY, "gender"]


def fit_imputer(train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fill function with the modes and group means (groups after the mode fill) of ``train``; it also caps incomes."""
    modes = fit_modes(train, ["gender", "married", "dependents", "self_employed", "credit_history"])
    filled = apply_fill(train, modes)
    amounts = fit_group_means(filled, "loan_amount", AMOUNT_BY, "_amt")
    terms = fit_group_means(filled, "loan_amount_term", TERM_BY, "_term")

    def fill(df: DataFrame) -> DataFrame:
        df = apply_group_fill(apply_fill(df, modes), "loan_amount", amounts, AMOUNT_BY, "_amt")
        return apply_group_fill(df, "loan_amount_term", terms, TERM_BY, "_term").withColumns({
            "applicant_income": cap("applicant_income", APPLICANT_INCOME_CAP).cast("bigint"),
            "coapplicant_income": cap("coapplicant_income", COAPPLICANT_INCOME_CAP)})

    return fill


def flagged_loans(spark: SparkSession, root: str) -> DataFrame:
    """Applications with categories in one spelling and flags for a missing amount or credit history."""
    return add_missing_flags(normalised_categories(loans(spark, root)), ["loan_amount", "credit_history"])


def loan_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing flags, train modes for categories and credit history, group means for
    amount and term, and capped incomes."""
    df = add_missing_flags(trimmed_categories(loans(spark, root)), ["loan_amount", "credit_history"])
    return fit_imputer(df.where(F.col("split") == "train"))(df).select(
        "loan_id", "gender", "married", "dependents", "self_employed", "credit_history", "loan_amount", "loan_amount_term",
        "applicant_income", "coapplicant_income", "loan_amount_missing", "credit_history_missing")


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM norm WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


LOAN_IMPUTATION_SQL = f"""
WITH norm AS (
  SELECT loan_id, nullif(upper(substr(trim(gender), 1, 1)) || lower(substr(trim(gender), 2)), '') AS gender,
    trim(married) AS married, trim(dependents) AS dependents, trim(self_employed) AS self_employed,
    trim(education) AS education, trim(property_area) AS property_area, credit_history, loan_amount,
    loan_amount_term, applicant_income, coapplicant_income, split
  FROM loan_applications),
filled AS (
  SELECT loan_id, coalesce(gender, {_mode_sql('gender')}) AS gender, coalesce(married, {_mode_sql('married')}) AS married,
    coalesce(dependents, {_mode_sql('dependents')}) AS dependents,
    coalesce(self_employed, {_mode_sql('self_employed')}) AS self_employed,
    coalesce(credit_history, {_mode_sql('credit_history')}) AS credit_history,
    education, property_area, loan_amount, loan_amount_term, applicant_income, coapplicant_income, split,
    (loan_amount IS NULL)::INT AS loan_amount_missing, (credit_history IS NULL)::INT AS credit_history_missing
  FROM norm),
amt AS (SELECT education, property_area, married, avg(loan_amount) AS m FROM filled WHERE split = 'train' GROUP BY ALL),
term AS (SELECT education, property_area, married, gender, avg(loan_amount_term) AS m FROM filled WHERE split = 'train' GROUP BY ALL)
SELECT f.loan_id, f.gender, f.married, f.dependents, f.self_employed, f.credit_history,
  coalesce(f.loan_amount, amt.m) AS loan_amount, coalesce(f.loan_amount_term, term.m) AS loan_amount_term,
  CASE WHEN f.applicant_income > 40000 THEN 40000 ELSE f.applicant_income END AS applicant_income,
  CASE WHEN f.coapplicant_income > 20000 THEN 20000 ELSE f.coapplicant_income END AS coapplicant_income,
  f.loan_amount_missing, f.credit_history_missing
FROM filled f
LEFT JOIN amt ON amt.education IS NOT DISTINCT FROM f.education AND amt.property_area IS NOT DISTINCT FROM f.property_area
  AND amt.married IS NOT DISTINCT FROM f.married
LEFT JOIN term ON term.education IS NOT DISTINCT FROM f.education AND term.property_area IS NOT DISTINCT FROM f.property_area
  AND term.married IS NOT DISTINCT FROM f.married AND term.gender IS NOT DISTINCT FROM f.gender
"""


def loan_feature_columns(df: DataFrame) -> DataFrame:
    """Total income, log amounts, the monthly instalment and income per instalment."""
    total = F.col("applicant_income").cast("double") + F.col("coapplicant_income")
    inst = annuity_instalment("loan_amount", "loan_amount_term", ANNUAL_RATE)
    return df.withColumns({
        "total_income": total, "log_total_income": positive_log(total),
        "log_loan_amount": positive_log("loan_amount"), "instalment": inst}).withColumn(
        "income_per_instalment", F.when(F.col("instalment") != 0, F.col("total_income") / F.col("instalment")))


def loan_features(spark: SparkSession, root: str) -> DataFrame:
    """Derived affordability features of each raw application."""
    return loan_feature_columns(loans(spark, root)).select(
        "loan_id", "total_income", "log_total_income", "log_loan_amount", "instalment", "income_per_instalment")


LOAN_FEATURES_SQL = """
WITH f AS (
  SELECT loan_id, applicant_income + coapplicant_income AS total_income, loan_amount,
    CASE WHEN loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL AND loan_amount_term > 0 THEN
      loan_amount * (0.0835 / 12) * pow(1 + 0.0835 / 12, loan_amount_term) / (pow(1 + 0.0835 / 12, loan_amount_term) - 1)
    END AS instalment
  FROM loan_applications)
SELECT loan_id, total_income, CASE WHEN total_income > 0 THEN ln(total_income) END AS log_total_income,
  CASE WHEN loan_amount > 0 THEN ln(loan_amount) END AS log_loan_amount, instalment,
  CASE WHEN instalment != 0 THEN total_income / instalment END AS income_per_instalment
FROM f
"""


# ---------------------------------------------------------------- profiling

def loan_amount_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median amount and approval rate per (education, self-employment)."""
    df = loans(spark, root).withColumn("self_employed", F.trim("self_employed"))
    keys = ["education", "self_employed"]
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg("loan_amount").alias("mean_loan_amount"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.avg(F.when((F.col("split") == "train") & F.col("loan_status").isNotNull(),
                     (F.col("loan_status") == "Y").cast("double"))).alias("approval_rate"))
    med = exact_quantiles(df, "loan_amount", {"median_loan_amount": 0.5}, keys)
    out = join_null_safe(stats, med, keys, how="left")
    return out.select(*keys, "n", "mean_loan_amount", "median_loan_amount", "n_train",
                      "approval_rate")


LOAN_AMOUNT_PIVOT_SQL = """
SELECT education, trim(self_employed) AS self_employed, count(*) AS n, avg(loan_amount) AS mean_loan_amount,
  quantile_cont(loan_amount, 0.5) AS median_loan_amount, count(*) FILTER (WHERE split = 'train') AS n_train,
  avg(CASE WHEN loan_status = 'Y' THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'train' AND loan_status IS NOT NULL) AS approval_rate
FROM loan_applications GROUP BY 1, 2
"""


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing (NULL or blank) count and share per column, overall and per split."""
    df = loans(spark, root)
    prof = profile.missing_profile(df, df.columns, blank_strings=True, by="split", by_levels=["train", "test"])
    return prof.select("column", "n_missing", "share", "n_missing_train", "n_missing_test")


def _missing_profile_sql() -> str:
    strings = ["loan_id", "gender", "married", "dependents", "education", "self_employed", "property_area",
               "loan_status", "split"]
    cols = ["loan_id", "gender", "married", "dependents", "education", "self_employed", "applicant_income",
            "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history", "property_area",
            "loan_status", "split"]
    parts = []
    for c in cols:
        m = f"({c} IS NULL OR trim({c}) = '')" if c in strings else f"({c} IS NULL)"
        parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {m}) AS n_missing, "
                     f"count(*) FILTER (WHERE {m}) / count(*) AS share, "
                     f"count(*) FILTER (WHERE {m} AND split = 'train') AS n_missing_train, "
                     f"count(*) FILTER (WHERE {m} AND split = 'test') AS n_missing_test FROM loan_applications")
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_profile_sql()


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of applicant income per education level."""
    out = profile.box_stats(loans(spark, root), "applicant_income", "education")
    return out.select("education", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


BOX_STATS_SQL = """
WITH q AS (SELECT education, quantile_cont(applicant_income, 0.25) AS q1, quantile_cont(applicant_income, 0.5) AS median,
                  quantile_cont(applicant_income, 0.75) AS q3 FROM loan_applications WHERE applicant_income IS NOT NULL GROUP BY 1),
w AS (SELECT q.education, q1, median, q3,
        min(applicant_income) FILTER (WHERE applicant_income >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(applicant_income) FILTER (WHERE applicant_income <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN loan_applications l ON l.education = q.education WHERE applicant_income IS NOT NULL GROUP BY ALL)
SELECT w.education, q1, median, q3, lower_whisker::DOUBLE AS lower_whisker, upper_whisker::DOUBLE AS upper_whisker,
  count(*) FILTER (WHERE applicant_income < lower_whisker OR applicant_income > upper_whisker) AS n_outliers
FROM w JOIN loan_applications l ON l.education = w.education WHERE applicant_income IS NOT NULL GROUP BY ALL
"""


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Applications with extreme incomes or zero coapplicant income, and their share."""
    return profile.threshold_counts(loans(spark, root), {
        "applicant_income_above_40000": F.col("applicant_income") > 40000,
        "coapplicant_income_above_20000": F.col("coapplicant_income") > 20000,
        "applicant_income_zero": F.col("applicant_income") == 0,
        "coapplicant_income_zero": F.col("coapplicant_income") == 0})


THRESHOLD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {cond}) AS n, count(*) FILTER (WHERE {cond}) / count(*) AS share "
    f"FROM loan_applications" for name, cond in [
        ("applicant_income_above_40000", "applicant_income > 40000"),
        ("coapplicant_income_above_20000", "coapplicant_income > 20000"),
        ("applicant_income_zero", "applicant_income = 0"),
        ("coapplicant_income_zero", "coapplicant_income = 0")])


# ---------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 75/25 fit / holdout assignment of train applications."""
    return labelled(spark, root).select("loan_id", "part", "u")


HOLDOUT_SPLIT_SQL = f"""
SELECT loan_id, CASE WHEN {HOLDOUT_U} < 0.25 THEN 'holdout' ELSE 'fit' END AS part, {HOLDOUT_U} AS u
FROM loan_applications WHERE split = 'train'
"""


def repeated_shuffle_splits(spark: SparkSession, root: str) -> DataFrame:
    """Ten stratified 75/25 splits: per repeat and class, the first quarter (rounded half up)
    in u(loan_id || ':' || repeat) order is test."""
    df = loans(spark, root).where((F.col("split") == "train") & F.col("loan_status").isNotNull())
    pos = repeated_positions(df.select("loan_id", "loan_status"), "loan_id", 10, strata=["loan_status"])
    return pos.select("loan_id", F.col("repeat").cast("int"),
                      (F.col("position") <= F.round(F.col("group_size") * 0.25)).alias("is_test"))


REPEATED_SHUFFLE_SPLITS_SQL = f"""
WITH r AS (
  SELECT loan_id, loan_status, rep::INT AS repeat,
    {sql_unit_hash("loan_id || ':' || CAST(rep AS VARCHAR)")} AS u
  FROM loan_applications, range(1, 11) t(rep) WHERE split = 'train' AND loan_status IS NOT NULL)
SELECT loan_id, repeat,
  row_number() OVER (PARTITION BY loan_status, repeat ORDER BY u, loan_id)
    <= round(0.25 * count(*) OVER (PARTITION BY loan_status, repeat)) AS is_test
FROM r
"""


# ---------------------------------------------------------------- neighbours

def loan_knn_classification(spark: SparkSession, root: str) -> DataFrame:
    """Majority vote of the 5 nearest fit applications (raw Euclidean distance) per holdout loan."""
    df = labelled(spark, root)
    complete = F.lit(True)
    for c in KNN_FEATURES + ["loan_status"]:
        complete = complete & F.col(c).isNotNull()
    df = df.where(complete).withColumn("vector", F.array(*[F.col(c).cast("double") for c in KNN_FEATURES]))
    fit = df.where(F.col("part") == "fit")
    hold = df.where(F.col("part") == "holdout")
    nn = nearest_rows(hold, fit, 5, query_id="loan_id", corpus_id="loan_id")
    votes = nn.join(fit.select(F.col("loan_id").alias("neighbour_id"), F.col("loan_status").alias("_s")),
                    "neighbour_id").groupBy("loan_id").agg(F.count_if(F.col("_s") == "Y").cast("int").alias("n_yes"))
    return hold.select("loan_id", F.col("loan_status").alias("truth")).join(votes, "loan_id").select(
        "loan_id", "n_yes", F.when(F.col("n_yes") >= 3, "Y").otherwise("N").alias("predicted"), "truth")


LOAN_KNN_CLASSIFICATION_SQL = f"""
WITH l AS (SELECT *, {HOLDOUT_U} AS u FROM loan_applications
           WHERE split = 'train' AND applicant_income IS NOT NULL AND coapplicant_income IS NOT NULL
             AND loan_amount IS NOT NULL AND loan_amount_term IS NOT NULL AND credit_history IS NOT NULL
             AND loan_status IS NOT NULL),
h AS (SELECT * FROM l WHERE u < 0.25), f AS (SELECT * FROM l WHERE u >= 0.25),
d AS (SELECT h.loan_id, f.loan_status AS s, row_number() OVER (PARTITION BY h.loan_id ORDER BY sqrt(
        pow(h.applicant_income - f.applicant_income, 2) + pow(h.coapplicant_income - f.coapplicant_income, 2)
        + pow(h.loan_amount - f.loan_amount, 2) + pow(h.loan_amount_term - f.loan_amount_term, 2)
        + pow(h.credit_history - f.credit_history, 2)), f.loan_id) AS rk
      FROM h, f)
SELECT d.loan_id, count(*) FILTER (WHERE s = 'Y')::INT AS n_yes,
  CASE WHEN count(*) FILTER (WHERE s = 'Y') >= 3 THEN 'Y' ELSE 'N' END AS predicted, max(h.loan_status) AS truth
FROM d JOIN h ON h.loan_id = d.loan_id WHERE rk <= 5 GROUP BY d.loan_id
"""
