"""Item-outlet sales jobs: cleaning, encoding, scaling, profiling, a grouped-mean
predictor, cross-validation and a one-feature least-squares fit.

Every job takes ``(spark, root)`` where ``root`` holds ``item_outlet_sales.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.features import recode
from tablewright.functions.hashing import join_key, sql_unit_hash, unit_hash
from tablewright.operators import evaluate, profile
from tablewright.operators.clean import apply_group_fill
from tablewright.operators.relational import join_null_safe
from tablewright.operators.sampling import hash_folds
from tablewright.operators.selection import correlated_drop
from tablewright.session import work_dir
from tablewright.sources.tables import read_table, write_table

# Fat-content spellings folded together (lower-cased, trimmed source -> canonical).
FAT_CONTENT_SPELLINGS = {"lf": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
NON_EDIBLE_PREFIX, NON_EDIBLE = "NC", "Non-Edible"
# Outlet age is measured against this year.
OUTLET_AGE_YEAR = 2013
ENCODED_COLS = ["item_type", "outlet_identifier", "outlet_type", "outlet_location_type"]
SCALED_COLS = ["item_weight", "item_visibility", "item_mrp"]
SUMMARY_COLS = ["item_weight", "item_visibility", "item_mrp", "outlet_establishment_year", "item_outlet_sales"]
CORR_COLS = ["item_weight", "item_visibility", "item_mrp", "outlet_establishment_year"]
KEYS = ["item_identifier", "outlet_identifier"]
ROW_KEY_SQL = "item_identifier || '|' || outlet_identifier"


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_outlet_sales")


def row_key() -> F.Column:
    return join_key("item_identifier", "outlet_identifier")


# ---------------------------------------------------------------- cleaning

def fat_content(col: str = "item_fat_content", item: str = "item_identifier") -> F.Column:
    """Trimmed fat content with spellings merged (case ignored); non-edible families win."""
    merged = recode(col, FAT_CONTENT_SPELLINGS, trim=True, fold_case=True)
    return F.when(F.col(item).startswith(NON_EDIBLE_PREFIX), F.lit(NON_EDIBLE)).otherwise(merged)


def clean_items(df: DataFrame, stats_rows: DataFrame | None = None) -> DataFrame:
    """Merged fat content, per-item weight and visibility fills, per-type outlet-size mode,
    outlet age and item category. Statistics come from ``stats_rows`` (default: all rows)."""
    src = df if stats_rows is None else stats_rows
    weights = src.groupBy("item_identifier").agg(F.avg("item_weight").alias("_w"))
    vis = src.where(F.col("item_visibility") != 0).groupBy("item_identifier").agg(
        F.avg("item_visibility").alias("_v"))
    sizes = profile.group_mode(src, ["outlet_type"], "outlet_size").select("outlet_type", F.col("mode").alias("_s"))
    out = df.withColumn("item_fat_content", fat_content())
    out = apply_group_fill(out, "item_weight", weights, ["item_identifier"], "_w")
    out = join_null_safe(out, vis, ["item_identifier"], how="left").withColumn(
        "item_visibility", F.when((F.col("item_visibility") == 0) & F.col("_v").isNotNull(), F.col("_v"))
        .otherwise(F.col("item_visibility"))).drop("_v")
    out = apply_group_fill(out, "outlet_size", sizes, ["outlet_type"], "_s")
    return out.withColumns({
        "outlet_years": (F.lit(OUTLET_AGE_YEAR) - F.col("outlet_establishment_year")).cast("int"),
        "item_category": F.substring("item_identifier", 1, 2)})


CLEAN_COLUMNS = ["item_identifier", "outlet_identifier", "item_weight", "item_fat_content", "item_visibility",
                 "outlet_size", "outlet_years", "item_category", "item_outlet_sales", "split"]


def item_sales_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned item-outlet table (written to the work folder and returned)."""
    out = clean_items(items(spark, root)).select(*CLEAN_COLUMNS)
    return write_table(out, f"{work_dir(spark, 'item_sales_cleaning')}/cleaned")


ITEM_SALES_CLEANING_SQL = """
WITH w AS (SELECT item_identifier, avg(item_weight) AS w FROM item_outlet_sales GROUP BY 1),
v AS (SELECT item_identifier, avg(item_visibility) AS v FROM item_outlet_sales WHERE item_visibility != 0 GROUP BY 1),
sz AS (SELECT outlet_type, outlet_size, count(*) AS n FROM item_outlet_sales WHERE outlet_size IS NOT NULL GROUP BY ALL),
m AS (SELECT outlet_type, outlet_size AS s FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_type ORDER BY n DESC, outlet_size) AS rk FROM sz) WHERE rk = 1)
SELECT t.item_identifier, t.outlet_identifier, coalesce(t.item_weight, w.w) AS item_weight,
  CASE WHEN starts_with(t.item_identifier, 'NC') THEN 'Non-Edible'
       WHEN lower(trim(item_fat_content)) IN ('lf', 'low fat') THEN 'Low Fat'
       WHEN lower(trim(item_fat_content)) = 'reg' THEN 'Regular' ELSE trim(item_fat_content) END AS item_fat_content,
  CASE WHEN t.item_visibility = 0 AND v.v IS NOT NULL THEN v.v ELSE t.item_visibility END AS item_visibility,
  coalesce(t.outlet_size, m.s) AS outlet_size, (2013 - outlet_establishment_year)::INT AS outlet_years,
  substr(t.item_identifier, 1, 2) AS item_category, item_outlet_sales, split
FROM item_outlet_sales t LEFT JOIN w USING (item_identifier) LEFT JOIN v USING (item_identifier)
LEFT JOIN m USING (outlet_type)
"""


# ---------------------------------------------------------------- encoding and scaling

def level_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Codes 0..k-1 of train levels in code-point order per column; NULL or unseen gets k."""
    df = items(spark, root)
    levels = profile.level_table(df.where(F.col("split") == "train"), ENCODED_COLS).cache()
    ks = levels.select("column", "k").distinct()
    long = df.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in ENCODED_COLS])).alias("_e"))
    long = long.select(*KEYS, "_e.column", "_e.level")
    coded = long.join(levels.select("column", "level", "code"), ["column", "level"], "left") \
        .join(ks, "column", "left")
    k = F.coalesce(F.col("k"), F.lit(0))
    return coded.select(*KEYS, "column", "level", F.coalesce(F.col("code"), k).cast("int").alias("code"),
                        k.cast("int").alias("k"))


def _level_sql() -> str:
    long = " UNION ALL ".join(f"SELECT item_identifier, outlet_identifier, '{c}' AS col, {c} AS level, split "
                              f"FROM item_outlet_sales" for c in ENCODED_COLS)
    return f"""
WITH long AS ({long}),
lv AS (SELECT col, level, (row_number() OVER (PARTITION BY col ORDER BY level) - 1)::INT AS code
       FROM (SELECT DISTINCT col, level FROM long WHERE split = 'train' AND level IS NOT NULL)),
k AS (SELECT col, count(*)::INT AS k FROM lv GROUP BY col)
SELECT item_identifier, outlet_identifier, long.col AS "column", long.level, coalesce(lv.code, coalesce(k.k, 0))::INT AS code,
  coalesce(k.k, 0)::INT AS k
FROM long LEFT JOIN lv ON lv.col = long.col AND lv.level = long.level LEFT JOIN k ON k.col = long.col
"""


LEVEL_ENCODING_SQL = _level_sql()


def numeric_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled and standardised values with train statistics (population sd)."""
    df = items(spark, root)
    train = df.where(F.col("split") == "train")
    stats = train.agg(*[f(c).alias(f"{n}_{c}") for c in SCALED_COLS
                        for n, f in [("min", F.min), ("max", F.max), ("mean", F.avg), ("sd", F.stddev_pop)]]
                      ).collect()[0]
    rows = []
    for c in SCALED_COLS:
        lo, hi, mu, sd = (stats[f"{n}_{c}"] for n in ("min", "max", "mean", "sd"))
        v = F.col(c).cast("double")
        scaled = F.lit(0.0) if lo is None or hi == lo else (v - F.lit(lo)) / F.lit(hi - lo)
        std = F.lit(0.0) if sd is None or sd == 0 else (v - F.lit(mu)) / F.lit(sd)
        rows.append(df.select(*KEYS, F.lit(c).alias("column"), v.alias("value"),
                              F.when(v.isNotNull(), scaled).alias("scaled"),
                              F.when(v.isNotNull(), std).alias("standardized")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


NUMERIC_SCALING_SQL = " UNION ALL ".join(f"""
SELECT item_identifier, outlet_identifier, '{c}' AS "column", {c} AS value,
  CASE WHEN {c} IS NULL THEN NULL WHEN s.mx = s.mn THEN 0.0 ELSE ({c} - s.mn) / (s.mx - s.mn) END AS scaled,
  CASE WHEN {c} IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE ({c} - s.mu) / s.sd END AS standardized
FROM item_outlet_sales, (SELECT min({c}) AS mn, max({c}) AS mx, avg({c}) AS mu, stddev_pop({c}) AS sd
                         FROM item_outlet_sales WHERE split = 'train') s""" for c in SCALED_COLS)


# ---------------------------------------------------------------- profiling

def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sd, extremes and quartiles of each numeric column per outlet type and overall."""
    return profile.describe(items(spark, root), SUMMARY_COLS, group_by="outlet_type")


COLUMN_SUMMARY_SQL = "SELECT * FROM (" + " UNION ALL ".join(f"""
SELECT g AS outlet_type, '{c}' AS "column", count(*) AS n_rows, count({c}) AS n, avg({c}::DOUBLE) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
  quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
  quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max
FROM (SELECT outlet_type AS g, * FROM item_outlet_sales UNION ALL SELECT 'ALL' AS g, * FROM item_outlet_sales)
GROUP BY g""" for c in SUMMARY_COLS) + ")"


def outlet_size_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent outlet size per outlet type (ties: alphabetically first), with NULL counts."""
    m = profile.group_mode(items(spark, root), ["outlet_type"], "outlet_size")
    return m.select("outlet_type", F.col("mode").alias("mode_size"),
                    F.coalesce(F.col("n_mode"), F.lit(0)).cast("bigint").alias("n_mode"),
                    F.col("n_null").cast("bigint"))


OUTLET_SIZE_MODE_SQL = """
WITH c AS (SELECT outlet_type, outlet_size, count(*) AS n FROM item_outlet_sales GROUP BY ALL),
m AS (SELECT outlet_type, outlet_size, n FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_type ORDER BY n DESC, outlet_size) AS rk
        FROM c WHERE outlet_size IS NOT NULL) WHERE rk = 1)
SELECT t.outlet_type, m.outlet_size AS mode_size, coalesce(m.n, 0) AS n_mode,
  coalesce(sum(c.n) FILTER (WHERE c.outlet_size IS NULL), 0)::BIGINT AS n_null
FROM (SELECT DISTINCT outlet_type FROM item_outlet_sales) t LEFT JOIN m USING (outlet_type)
LEFT JOIN c ON c.outlet_type = t.outlet_type GROUP BY t.outlet_type, m.outlet_size, m.n
"""


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """30 equal-width bins of list price over the global range, per outlet type."""
    return profile.histogram(items(spark, root), "item_mrp", 30, group_by="outlet_type")


VALUE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(item_mrp) AS lo, max(item_mrp) AS hi,
                  CASE WHEN max(item_mrp) > min(item_mrp) THEN (max(item_mrp) - min(item_mrp)) / 30 ELSE 1.0 END AS w
           FROM item_outlet_sales WHERE item_mrp IS NOT NULL),
x AS (SELECT outlet_type, least(floor((item_mrp - lo) / w), 29)::INT AS bin, lo, w
      FROM item_outlet_sales, b WHERE item_mrp IS NOT NULL)
SELECT outlet_type, bin, any_value(lo) + bin * any_value(w) AS lower, any_value(lo) + (bin + 1) * any_value(w) AS upper,
  count(*) AS n, count(*) / (sum(count(*)) OVER (PARTITION BY outlet_type) * any_value(w)) AS density
FROM x GROUP BY outlet_type, bin
"""


def value_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of non-zero item visibility on a 200-point grid."""
    df = items(spark, root).where(F.col("item_visibility") != 0)
    return profile.gaussian_density(df, "item_visibility", 200)


VALUE_DENSITY_SQL = """
WITH v AS (SELECT item_visibility AS v FROM item_outlet_sales WHERE item_visibility IS NOT NULL AND item_visibility != 0),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, 1.06 * stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT j::INT AS j, lo + j * (hi - lo) / 199 AS x, h FROM s, range(0, 200) t(j))
SELECT j, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density FROM g, v GROUP BY j, x
"""


def correlated_feature_drop(spark: SparkSession, root: str) -> DataFrame:
    """Drop item features correlated above 0.7 with another, the one with the higher mean |r| first."""
    df = items(spark, root).where(F.col("split") == "train")
    for c in CORR_COLS:
        df = df.where(F.col(c).isNotNull())
    pairs = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_pairs(df, CORR_COLS).collect()}
    mean_abs, dropped = correlated_drop(pairs, CORR_COLS, 0.7)
    rows = [(c, float(mean_abs[c]), c in dropped) for c in sorted(CORR_COLS)]
    return spark.createDataFrame(rows, "column string, mean_abs_corr double, dropped boolean")


# ---------------------------------------------------------------- predictors

def labelled_items(spark: SparkSession, root: str) -> DataFrame:
    return items(spark, root).where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull()) \
        .withColumn("u", unit_hash(row_key()))


def sales_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout MSE, RMSE and R^2 of the fit-row mean sales per (item type, outlet type)."""
    df = labelled_items(spark, root)
    fit, hold = df.where(F.col("u") >= 0.25), df.where(F.col("u") < 0.25)
    overall = fit.agg(F.avg("item_outlet_sales")).collect()[0][0]
    means = fit.groupBy("item_type", "outlet_type").agg(F.avg("item_outlet_sales").alias("_m"))
    pred = join_null_safe(hold, means, ["item_type", "outlet_type"], "left").withColumn(
        "prediction", F.coalesce(F.col("_m"), F.lit(overall)))
    return evaluate.regression_metrics(pred, "item_outlet_sales", "prediction")


SALES_REGRESSION_METRICS_SQL = f"""
WITH l AS (SELECT *, {sql_unit_hash(ROW_KEY_SQL)} AS u FROM item_outlet_sales
           WHERE split = 'train' AND item_outlet_sales IS NOT NULL),
f AS (SELECT * FROM l WHERE u >= 0.25), h AS (SELECT * FROM l WHERE u < 0.25),
g AS (SELECT item_type, outlet_type, avg(item_outlet_sales) AS m FROM f GROUP BY ALL),
p AS (SELECT h.item_outlet_sales AS y, coalesce(g.m, (SELECT avg(item_outlet_sales) FROM f)) AS yhat
      FROM h LEFT JOIN g ON g.item_type IS NOT DISTINCT FROM h.item_type AND g.outlet_type IS NOT DISTINCT FROM h.outlet_type)
SELECT count(*) AS n, avg(pow(y - yhat, 2)) AS mse, sqrt(avg(pow(y - yhat, 2))) AS rmse,
  1 - sum(pow(y - yhat, 2)) / nullif(sum(pow(y - (SELECT avg(y) FROM p), 2)), 0) AS r2 FROM p
"""


def sales_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold CV of the mean predictor: train and test RMSE per fold, then mean and sample sd.

    Each row joins the five fold means (a five-row table) and scores itself as
    test for its own fold and train for the other four, in one aggregate.
    """
    df = hash_folds(labelled_items(spark, root), row_key(), 5)
    per_fold = df.groupBy("fold").agg(F.sum("item_outlet_sales").alias("_s"), F.count("*").alias("_n")).collect()
    tot_s, tot_n = sum(r["_s"] for r in per_fold), sum(r["_n"] for r in per_fold)
    means = {r["fold"]: (tot_s - r["_s"]) / (tot_n - r["_n"]) for r in per_fold if tot_n > r["_n"]}
    rows = []
    for f, m in sorted(means.items()):
        err = (F.col("item_outlet_sales") - F.lit(m)) ** 2
        rows.append(F.struct(F.lit(f).alias("f"), F.sqrt(F.avg(F.when(F.col("fold") != f, err))).alias("train_rmse"),
                             F.sqrt(F.avg(F.when(F.col("fold") == f, err))).alias("test_rmse")))
    folds = df.agg(F.array(*rows).alias("a")).select(F.explode("a").alias("r")).select("r.*")
    folds = folds.select(F.col("f").cast("string").alias("fold"), "train_rmse", "test_rmse").cache()
    summary = folds.agg(F.avg("train_rmse").alias("m_tr"), F.avg("test_rmse").alias("m_te"),
                        F.stddev_samp("train_rmse").alias("s_tr"), F.stddev_samp("test_rmse").alias("s_te"))
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("fold"), F.col("m_tr").alias("train_rmse"), F.col("m_te").alias("test_rmse")),
        F.struct(F.lit("sd").alias("fold"), F.col("s_tr").alias("train_rmse"), F.col("s_te").alias("test_rmse")))
    ).alias("r")).select("r.*")
    return folds.unionByName(extra)


SALES_CROSS_VALIDATION_SQL = f"""
WITH l AS (SELECT item_outlet_sales AS y, least(floor(5 * {sql_unit_hash(ROW_KEY_SQL)}), 4)::INT AS fold
           FROM item_outlet_sales WHERE split = 'train' AND item_outlet_sales IS NOT NULL),
m AS (SELECT f.fold AS f, avg(l.y) AS m FROM (SELECT DISTINCT fold FROM l) f JOIN l ON l.fold != f.fold GROUP BY f.fold),
r AS (SELECT m.f, sqrt(avg(pow(y - m.m, 2)) FILTER (WHERE l.fold != m.f)) AS train_rmse,
             sqrt(avg(pow(y - m.m, 2)) FILTER (WHERE l.fold = m.f)) AS test_rmse FROM m, l GROUP BY m.f)
SELECT CAST(f AS VARCHAR) AS fold, train_rmse, test_rmse FROM r
UNION ALL SELECT 'mean', avg(train_rmse), avg(test_rmse) FROM r
UNION ALL SELECT 'sd', stddev_samp(train_rmse), stddev_samp(test_rmse) FROM r
"""


def sales_price_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares of sales on list price over train rows: slope, intercept, R^2, RMSE."""
    df = items(spark, root).where((F.col("split") == "train") & F.col("item_outlet_sales").isNotNull()
                                  & F.col("item_mrp").isNotNull())
    y, x = "item_outlet_sales", "item_mrp"
    fit = df.agg(F.count("*").alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                 F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()[0]
    slope = fit["cxy"] / fit["vx"] if fit["vx"] else None
    intercept = fit["my"] - slope * fit["mx"] if slope is not None else None
    if slope is None:
        return spark.createDataFrame([(fit["n"], None, None, None, None)],
                                     "n bigint, slope double, intercept double, r2 double, rmse double")
    res = F.col(y) - (F.lit(intercept) + F.lit(slope) * F.col(x))
    return df.agg(F.count("*").alias("n"), F.sum(res * res).alias("_sse"),
                  (F.var_pop(y) * F.count("*")).alias("_sst")).select(
        "n", F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))


SALES_PRICE_REGRESSION_SQL = """
WITH d AS (SELECT item_mrp AS x, item_outlet_sales AS y FROM item_outlet_sales
           WHERE split = 'train' AND item_outlet_sales IS NOT NULL AND item_mrp IS NOT NULL),
c AS (SELECT covar_pop(x, y) / var_pop(x) AS slope, avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept FROM d)
SELECT count(*) AS n, any_value(slope) AS slope, any_value(intercept) AS intercept,
  1 - sum(pow(y - intercept - slope * x, 2)) / (var_pop(y) * count(*)) AS r2,
  sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse FROM d, c
"""


# ---------------------------------------------------------------- outlets by year

def item_outlet_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales and known item visibility per establishment year of the outlets; visibility 0 is unknown."""
    year = "outlet_establishment_year"
    df = items(spark, root).withColumns({
        "sales": F.col("item_outlet_sales").cast("double"),
        "visibility": F.when(F.col("item_visibility") != 0, F.col("item_visibility").cast("double"))})

    def spread(c: str) -> list[F.Column]:
        return [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd"), F.min(c).alias(f"{c}_min"),
                F.max(c).alias(f"{c}_max")]

    out = df.groupBy(year).agg(
        F.count_distinct("outlet_identifier").alias("n_outlets"), F.count("*").alias("n_rows"),
        F.count("sales").alias("sales_n"), F.count_if(F.col("item_visibility") == 0).alias("visibility_unknown"),
        *spread("sales"), *spread("visibility"))
    for value, probs in (("sales", {"sales_q1": 0.25, "sales_median": 0.5, "sales_q3": 0.75}),
                         ("visibility", {"visibility_median": 0.5})):
        out = join_null_safe(out, profile.exact_quantiles(df, value, probs, [year]), [year], how="left")
    return out.select(
        F.col(year).cast("int"), (F.lit(OUTLET_AGE_YEAR) - F.col(year)).cast("int").alias("outlet_years"), "n_outlets", "n_rows",
        "sales_n", *[f"sales_{s}" for s in ("mean", "sd", "min", "q1", "median", "q3", "max")],
        "visibility_unknown", *[f"visibility_{s}" for s in ("mean", "sd", "min", "median", "max")])


ITEM_OUTLET_PROFILE_BY_YEAR_SQL = """
WITH t AS (SELECT *, item_outlet_sales::DOUBLE AS s, CASE WHEN item_visibility != 0 THEN item_visibility::DOUBLE END AS v
           FROM item_outlet_sales)
SELECT outlet_establishment_year::INT AS outlet_establishment_year, (2013 - outlet_establishment_year)::INT AS outlet_years,
  count(DISTINCT outlet_identifier) AS n_outlets, count(*) AS n_rows, count(s) AS sales_n, avg(s) AS sales_mean,
  stddev_samp(s) AS sales_sd, min(s) AS sales_min, quantile_cont(s, 0.25) AS sales_q1, median(s) AS sales_median,
  quantile_cont(s, 0.75) AS sales_q3, max(s) AS sales_max, count(*) FILTER (WHERE item_visibility = 0) AS visibility_unknown,
  avg(v) AS visibility_mean, stddev_samp(v) AS visibility_sd, min(v) AS visibility_min, median(v) AS visibility_median,
  max(v) AS visibility_max
FROM t GROUP BY ALL
"""
