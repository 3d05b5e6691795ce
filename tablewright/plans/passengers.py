"""Passenger jobs: derived features, grouped age imputation, survival breakdowns and
repeated stratified folds.

Every job takes ``(spark, root)`` where ``root`` holds ``passengers.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.features import fold_title, title_from_name
from tablewright.functions.hashing import sql_unit_hash
from tablewright.operators.clean import apply_group_fill, fit_group_medians
from tablewright.operators.profile import exact_quantiles
from tablewright.operators.sampling import repeated_positions
from tablewright.sources.tables import read_table


def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def with_features(df: DataFrame) -> DataFrame:
    """Title (folded), family size, ticket group size, fare per person and cabin flags.

    Ticket group sizes are counted with an aggregate joined back on the
    ticket, so a very large travelling group never sits in one window task.
    """
    tickets = df.groupBy("ticket").agg(F.count("*").alias("ticket_count"))
    cabin = F.trim("cabin")
    known = F.col("cabin").isNotNull() & (cabin != "")
    out = df.join(tickets, "ticket", "left").withColumns({
        "title": fold_title(title_from_name("name"), "sex"),
        "family_size": (F.col("sibsp") + F.col("parch") + 1).cast("int"),
        "fare_per_person": F.col("fare") / F.col("ticket_count"),
        "cabin_known": F.coalesce(known, F.lit(False)),
        "multi_cabin": cabin.contains(" "),
        "deck": F.when(known, F.substring(cabin, 1, 1))})
    return out


def passenger_features(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger, train and test together: title, family, ticket group, fare share, cabin flags."""
    return with_features(passengers(spark, root)).select(
        "passenger_id", "title", "family_size", "ticket_count", "fare_per_person", "cabin_known",
        "multi_cabin", "deck")


TITLE_SQL = """CASE
  WHEN t IN ('Mlle', 'Ms') THEN 'Miss' WHEN t = 'Mme' THEN 'Mrs'
  WHEN t IN ('Mr', 'Mrs', 'Miss', 'Master') THEN t
  WHEN lower(sex) = 'male' THEN 'Sir' WHEN lower(sex) = 'female' THEN 'Lady' ELSE t END"""

RAW_TITLE_SQL = ("split_part(CASE WHEN instr(name, ', ') > 0 THEN substr(name, instr(name, ', ') + 2) ELSE name END,"
                 " '.', 1)")

PASSENGER_FEATURES_SQL = f"""
WITH p AS (SELECT *, {RAW_TITLE_SQL} AS t FROM passengers),
tk AS (SELECT ticket, count(*) AS ticket_count FROM passengers GROUP BY ticket)
SELECT passenger_id, {TITLE_SQL} AS title, (sibsp + parch + 1)::INT AS family_size, tk.ticket_count,
  fare / tk.ticket_count AS fare_per_person, coalesce(cabin IS NOT NULL AND trim(cabin) != '', false) AS cabin_known,
  contains(trim(cabin), ' ') AS multi_cabin,
  CASE WHEN cabin IS NOT NULL AND trim(cabin) != '' THEN substr(trim(cabin), 1, 1) END AS deck
FROM p LEFT JOIN tk USING (ticket)
"""


def passenger_age_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages from the train median of the same (title, class), else the train median."""
    df = passengers(spark, root).withColumn("title", fold_title(title_from_name("name"), "sex"))
    train = df.where(F.col("split") == "train")
    overall = exact_quantiles(train, "age", {"m": 0.5}).collect()
    overall_median = overall[0]["m"] if overall else None
    medians = fit_group_medians(train, "age", ["title", "pclass"], "_med")
    out = df.withColumn("age_was_missing", F.col("age").isNull()).withColumn("age_filled", F.col("age"))
    out = apply_group_fill(out, "age_filled", medians, ["title", "pclass"], "_med", F.lit(overall_median))
    return out.select("passenger_id", F.col("age_filled").cast("double"), "age_was_missing")


PASSENGER_AGE_IMPUTATION_SQL = f"""
WITH p AS (SELECT *, {TITLE_SQL} AS title FROM (SELECT *, {RAW_TITLE_SQL} AS t FROM passengers)),
g AS (SELECT title, pclass, quantile_cont(age, 0.5) AS m FROM p WHERE split = 'train' GROUP BY ALL),
o AS (SELECT quantile_cont(age, 0.5) AS m FROM p WHERE split = 'train')
SELECT passenger_id, coalesce(age, g.m, o.m)::DOUBLE AS age_filled, age IS NULL AS age_was_missing
FROM p LEFT JOIN g ON g.title IS NOT DISTINCT FROM p.title AND g.pclass IS NOT DISTINCT FROM p.pclass, o
"""


def survival_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Survivors and deaths of labelled passengers per (class, sex, raw title), with shares."""
    df = passengers(spark, root).where((F.col("split") == "train") & F.col("survived").isNotNull())
    df = df.withColumn("title", F.trim(title_from_name("name")))
    keys = ["pclass", "sex", "title"]
    counts = df.groupBy(*keys, "survived").agg(F.count("*").alias("n"))
    per_group = Window.partitionBy(*keys)  # over the small count table, at most two rows per group
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_group))


SURVIVAL_BREAKDOWN_SQL = f"""
WITH c AS (SELECT pclass, sex, trim({RAW_TITLE_SQL}) AS title, survived, count(*) AS n
           FROM passengers WHERE split = 'train' AND survived IS NOT NULL GROUP BY ALL)
SELECT pclass, sex, title, survived, n, n / sum(n) OVER (PARTITION BY pclass, sex, title) AS share FROM c
"""


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Ten stratified folds, repeated ten times: within each survival class, rows in
    u(passenger_id || ':' || repeat) order are dealt to folds 0..9 in turn."""
    df = passengers(spark, root).where((F.col("split") == "train") & F.col("survived").isNotNull())
    pos = repeated_positions(df.select("passenger_id", "survived"), "passenger_id", 10, strata=["survived"])
    return pos.select("passenger_id", F.col("repeat").cast("int"),
                      F.pmod(F.col("position") - 1, F.lit(10)).cast("int").alias("fold"))


STRATIFIED_FOLDS_SQL = f"""
WITH r AS (SELECT passenger_id, survived, rep::INT AS repeat,
             {sql_unit_hash("CAST(passenger_id AS VARCHAR) || ':' || CAST(rep AS VARCHAR)")} AS u
           FROM passengers, range(1, 11) t(rep) WHERE split = 'train' AND survived IS NOT NULL)
SELECT passenger_id, repeat,
  ((row_number() OVER (PARTITION BY survived, repeat ORDER BY u, passenger_id) - 1) % 10)::INT AS fold
FROM r
"""
