"""Profiling: order statistics, summaries, level counts, modes, histograms, correlation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import ordered_positions, running_totals
from tablewright.operators.relational import join_null_safe


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics, per group.

    For n sorted non-NULL values and probability p the position is
    h = 1 + p (n - 1), and the quantile x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)),
    the same as SQL ``percentile`` / ``quantile_cont``. Values are first
    counted per distinct value, then ranked with bucketed running totals, so
    no group, however large, is held by one task. Returns one row per group
    with one column per ``probs`` key.
    """
    groups = list(group_by)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*groups, F.col(value).cast("double").alias("_x"))
               .agg(F.count("*").alias("_c")))
    ranked = running_totals(counted, ["_x"], {"_cum": "_c"}, groups, with_group_totals=True)
    ranked = ranked.withColumn("_prev", F.col("_cum") - F.col("_c")).withColumnRenamed("_cum_total", "_n")

    group_n = ranked.select(*groups, "_n").distinct()
    targets = group_n.select(
        *groups, "_n",
        F.explode(F.array(*[F.struct(F.lit(k).alias("_q"), F.lit(float(p)).alias("_p"))
                            for k, p in probs.items()])).alias("_t"))
    targets = targets.select(*groups, "_t._q", (F.lit(1.0) + F.col("_t._p") * (F.col("_n") - 1)).alias("_h"))
    targets = targets.withColumns({"_lo": F.floor("_h").cast("long"), "_hi": F.ceil("_h").cast("long")})
    ends = targets.select(*groups, "_q", "_h", F.explode(F.array(
        F.struct(F.lit("lo").alias("_end"), F.col("_lo").alias("_rank")),
        F.struct(F.lit("hi").alias("_end"), F.col("_hi").alias("_rank")))).alias("_e"))
    ends = ends.select(*groups, "_q", "_h", "_e._end", "_e._rank")

    ends = ends.withColumnsRenamed({g: f"_e_{g}" for g in groups})
    cond = [F.col(g).eqNullSafe(F.col(f"_e_{g}")) for g in groups]
    hit = ranked.join(ends, on=cond + [F.col("_prev") < F.col("_rank"), F.col("_rank") <= F.col("_cum")])
    picked = hit.select(*groups, "_q", "_h", "_end", "_x")
    per_q = picked.groupBy(*groups, "_q").agg(
        F.first("_h").alias("_h"),
        F.max(F.when(F.col("_end") == "lo", F.col("_x"))).alias("_xlo"),
        F.max(F.when(F.col("_end") == "hi", F.col("_x"))).alias("_xhi"))
    per_q = per_q.withColumn(
        "_qv", F.col("_xlo") + (F.col("_h") - F.floor("_h")) * (F.col("_xhi") - F.col("_xlo")))
    wide = per_q.groupBy(*groups).pivot("_q", list(probs)).agg(F.first("_qv"))
    return wide


def describe(df: DataFrame, columns: Sequence[str], group_by: str | None = None,
             all_label: str = "ALL") -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max per column and group.

    Each row counts in its own group and in one extra group ``all_label``.
    Output: (group, column, n_rows, n, mean, std, min, q1, median, q3, max).
    """
    gname = group_by or "group"
    base = df.select(
        F.explode(F.array(F.col(group_by).cast("string"), F.lit(all_label))).alias(gname) if group_by
        else F.lit(all_label).alias(gname), *[F.col(c).cast("double").alias(c) for c in columns])
    long = base.unpivot([gname], list(columns), "column", "value")
    stats = long.groupBy(gname, "column").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    stats = stats.withColumn("std", F.when(F.col("n") >= 2, F.col("std")))
    quart = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [gname, "column"])
    out = join_null_safe(stats, quart, [gname, "column"], how="left")
    return out.select(gname, "column", "n_rows", "n", "mean", "std", "min", "q1", "median", "q3", "max")


def missing_profile(df: DataFrame, columns: Sequence[str], blank_strings: bool = True,
                    tokens: Sequence[str] = (), by: str | None = None,
                    by_levels: Sequence[str] = ()) -> DataFrame:
    """Missing count and share per column in one pass; optional counts per level of ``by``.

    Missing is NULL, and for string columns also a blank value (after trimming)
    or one of ``tokens`` (after trimming).
    """
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)

    def is_missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] == "string":
            t = F.trim(F.col(c))
            if blank_strings:
                cond = cond | (t == "")
            if tokens:
                cond = cond | t.isin(list(tokens))
        return cond

    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(is_missing(c)).alias(f"m{i}"))
        for j, level in enumerate(by_levels):
            aggs.append(F.count_if(is_missing(c) & (F.col(by) == level)).alias(f"m{i}_{j}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("n_missing"),
                     *[F.col(f"m{i}_{j}").alias(f"n_missing_{lv}") for j, lv in enumerate(by_levels)])
            for i, c in enumerate(columns)]
    out = one.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    return out.withColumn("share", F.col("n_missing") / F.col("_rows")).drop("_rows")


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values per column, and the count with NULL as one more level."""
    base = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = base.unpivot([], list(columns), "column", "value")
    levels = long.groupBy("column", "value").agg(F.lit(1).alias("_one"))
    return levels.groupBy("column").agg(
        F.count("value").alias("n_distinct"),
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct_with_null"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency and share of each non-NULL level of each column (as text)."""
    base = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = base.unpivot([], list(columns), "column", "level").where(F.col("level").isNotNull())
    counts = long.groupBy("column", "level").agg(F.count("*").alias("n"))
    per_col = counts.groupBy("column").agg(F.sum("n").alias("_tot"))
    return counts.join(per_col, "column").withColumn("share", F.col("n") / F.col("_tot")).drop("_tot")


def group_mode(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Most frequent non-NULL value per group (ties: lowest value), with its count
    and the group's NULL count. Groups with no value get a NULL mode."""
    groups = list(group_by)
    counts = df.groupBy(*groups, column).agg(F.count("*").alias("_n"))
    best = counts.where(F.col(column).isNotNull()).groupBy(*groups).agg(F.max("_n").alias("_max_n"))
    # ties go to the lowest value: among values with the top count take the minimum
    top = counts.join(best, on=groups).where(F.col("_n") == F.col("_max_n"))
    mode = top.groupBy(*groups).agg(F.min(column).alias("mode"), F.first("_max_n").alias("n_mode"))
    nulls = counts.groupBy(*groups).agg(F.sum(F.when(F.col(column).isNull(), F.col("_n")).otherwise(0))
                                        .alias("n_null"))
    return nulls.join(mode, on=groups, how="left")


def crosstab(df: DataFrame, row: str, col: str, all_label: str = "ALL") -> DataFrame:
    """Cell counts with margins, row / column / total shares and chi-square contributions.

    Margin rows carry ``all_label``; chi2 = (n - e)^2 / e with e from the margins,
    NULL on margin rows.
    """
    base = df.select(F.col(row).cast("string").alias(row), F.col(col).cast("string").alias(col))
    cube = base.cube(row, col).agg(
        F.count("*").alias("n"), F.grouping(row).alias("_gr"), F.grouping(col).alias("_gc"))
    cube = cube.withColumns({
        row: F.when(F.col("_gr") == 1, F.lit(all_label)).otherwise(F.col(row)),
        col: F.when(F.col("_gc") == 1, F.lit(all_label)).otherwise(F.col(col))})
    row_tot = cube.where((F.col("_gc") == 1) & (F.col("_gr") == 0)).select(row, F.col("n").alias("_rt"))
    col_tot = cube.where((F.col("_gr") == 1) & (F.col("_gc") == 0)).select(col, F.col("n").alias("_ct"))
    total = df.count()
    out = (cube.withColumn("_t", F.lit(total))
           .join(row_tot, on=row, how="left").join(col_tot, on=col, how="left"))
    # margin rows: their row / column totals are the margin itself or the grand total
    rt = F.when(F.col("_gr") == 1, F.col("_t")).otherwise(F.col("_rt"))
    ct = F.when(F.col("_gc") == 1, F.col("_t")).otherwise(F.col("_ct"))
    e = F.col("_rt") * F.col("_ct") / F.col("_t")
    return out.select(
        row, col, "n",
        (F.col("n") / rt).alias("row_share"), (F.col("n") / ct).alias("col_share"),
        (F.col("n") / F.col("_t")).alias("total_share"),
        F.when((F.col("_gr") == 0) & (F.col("_gc") == 0), (F.col("n") - e) ** 2 / e).alias("chi2"))


def histogram(df: DataFrame, value: str, bins: int, group_by: str | None = None) -> DataFrame:
    """Equal-width bins between the global minimum and maximum; the maximum falls in the last bin.

    All-equal values give one bin 0 of width 1. Output per (group, bin) with
    values: lower, upper, n, density = n / (values in the group x width).
    """
    vals = df.where(F.col(value).isNotNull())
    bounds = vals.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()[0]
    keys = [group_by] if group_by else []
    if bounds["lo"] is None:
        return vals.select(*keys, F.lit(0).alias("bin"), F.lit(0.0).alias("lower"), F.lit(0.0).alias("upper"),
                           F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("density")).limit(0)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    w = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = vals.withColumn("bin", b).groupBy(*keys, "bin").agg(F.count("*").alias("n"))
    totals = Window.partitionBy(*keys) if keys else Window.partitionBy()
    out = counts.withColumn("_g", F.sum("n").over(totals))  # one row per (group, bin)
    return out.select(*keys, "bin",
                      (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                      "n", (F.col("n") / (F.col("_g") * F.lit(w))).alias("density"))


def gaussian_density(df: DataFrame, value: str, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Silverman's bandwidth.

    h = 1.06 x sample sd x n^(-1/5). Every distinct value adds its kernel, times its
    number of rows, at all grid points; the per-point sums are partially aggregated in each task, so the
    grid never meets the data in a join.
    """
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    st = vals.agg(F.count("*").alias("n"), F.stddev_samp("v").alias("sd"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    spark = df.sparkSession
    if st["n"] == 0:
        return spark.createDataFrame([], "j int, x double, density double")
    n, lo, hi = st["n"], st["lo"], st["hi"]
    sd = st["sd"] if st["sd"] is not None else 0.0
    h = 1.06 * sd * n ** (-0.2)
    step = (hi - lo) / (grid_points - 1)
    norm = 1.0 / (h * math.sqrt(2 * math.pi)) if h > 0 else float("nan")
    grid = F.sequence(F.lit(0), F.lit(grid_points - 1))
    contrib = vals.groupBy("v").agg(F.count("*").alias("c")).select(F.posexplode(F.transform(
        grid, lambda j: F.col("c") * F.exp(-(((F.lit(lo) + j * F.lit(step)) - F.col("v")) / F.lit(h)) ** 2 / 2)))
        .alias("j", "k"))
    sums = contrib.groupBy("j").agg(F.sum("k").alias("_s"))
    return sums.select(F.col("j").cast("int"), (F.lit(lo) + F.col("j") * F.lit(step)).alias("x"),
                       (F.col("_s") / F.lit(n) * F.lit(norm)).alias("density"))


def box_stats(df: DataFrame, value: str, group_by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and outlier counts."""
    vals = df.where(F.col(value).isNotNull()).select(group_by, F.col(value).cast("double").alias("_v"))
    q = exact_quantiles(vals, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group_by])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    j = join_null_safe(vals, q, [group_by])
    lo_f = F.col("q1") - 1.5 * F.col("_iqr")
    hi_f = F.col("q3") + 1.5 * F.col("_iqr")
    w = j.groupBy(group_by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo_f, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_f, F.col("_v"))).alias("upper_whisker"))
    j2 = join_null_safe(vals, w, [group_by])
    outl = j2.groupBy(group_by).agg(F.count_if((F.col("_v") < F.col("lower_whisker")) |
                                               (F.col("_v") > F.col("upper_whisker"))).alias("n_outliers"))
    return join_null_safe(w, outl, [group_by])


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r (sample covariance over the product of sample sds) for every unordered pair.

    One aggregate pass; a pair with a constant column gets NULL.
    Output (col_a, col_b, r) with col_a < col_b alphabetically.
    """
    cols = sorted(columns)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"sd_{i}"))
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            b = cols[j]
            aggs.append(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"cv_{i}_{j}"))
            pairs.append((i, j))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                     F.when((F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0),
                            F.col(f"cv_{i}_{j}") / (F.col(f"sd_{i}") * F.col(f"sd_{j}"))).alias("r"))
            for i, j in pairs]
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def threshold_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Rows meeting each named condition (NULL never meets) and their share of all rows."""
    one = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks.values())])
    rows = [F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("n")) for i, name in enumerate(checks)]
    out = one.select("_rows", F.explode(F.array(*rows)).alias("r")).select("_rows", "r.*")
    return out.withColumn("share", F.col("n") / F.col("_rows")).drop("_rows")


def level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL levels per column, coded 0..k-1 in code-point order, with k."""
    base = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    levels = base.unpivot([], list(columns), "column", "level").where(F.col("level").isNotNull()).distinct()
    coded = ordered_positions(levels, ["level"], partition_by=["column"], name="_pos", with_group_size=True)
    return coded.select("column", "level", (F.col("_pos") - 1).cast("int").alias("code"),
                        F.col("group_size").cast("int").alias("k"))
