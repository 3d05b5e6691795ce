"""Naive Bayes on category levels and numbers together, for many training sets in one pass.

All that a model needs are counts of levels and moments of numbers, and both can be subtracted:
the model of all folds but one comes from the totals less that fold's share. Resampling is a
weight per row, so one pass over the rows also serves several ways of resampling. The driver
receives levels that some model keeps and one row of sums per fold and class.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"
#: Standard deviation where a class has fewer than two different values.
LEAST_SD = 0.001


def _sums(rows, key, fields) -> dict:
    """Add up ``fields`` of collected rows by ``key``."""
    sums: dict = defaultdict(lambda: [0.0] * len(fields))
    for r in rows:
        sums[key(r)] = [a + float(r[f] or 0) for a, f in zip(sums[key(r)], fields)]
    return sums


def fit_mixed_naive_bayes(df: DataFrame, label: str, folded: Sequence[str], levels: Sequence[str], numbers: Sequence[str],
                          fold: str | None = None, weights: dict[str, Column] | None = None, min_share: float = 0.05,
                          extra: tuple[str, DataFrame] | None = None) -> DataFrame:
    """One model per held-out fold and treatment, as a small table for ``score_mixed_naive_bayes``.

    ``folded`` columns keep the levels that at least ``min_share`` of a model's rows have, others count as 'Other';
    ``levels`` columns are used as they are and should have few levels. P(level | class) = (n + 1) / (rows with a
    value + distinct levels). Numbers follow a normal density with the class's mean and sample deviation. NULLs are
    left out. ``weights`` gives each treatment a column that says how often a row counts; kept levels and distinct
    levels come from the unweighted rows. ``extra`` names another treatment: the first one's counts plus those of further
    rows with a column ``held``, the fold whose model they belong to. Without ``fold`` there is one model, held = 0, of all rows.
    """
    weights = weights or {"none": F.lit(1)}
    names, columns = list(weights), [*folded, *levels]
    w = [f"_w{i}" for i in range(len(names))]
    rows = df.select(F.col(label).cast("int").alias("_y"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"),
                     *[F.col(c).cast("string").alias(c) for c in columns], *[F.col(c).cast("double").alias(c) for c in numbers],
                     *[weights[t].cast("double").alias(x) for t, x in zip(names, w)])

    def moments(data: DataFrame, by: str, ws: Sequence[str]) -> list:
        return data.groupBy(by, "_y").agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in ws], *[
            F.sum(F.when(F.col(c).isNotNull(), F.col(x)) * power).alias(f"{c}{x}{i}") for c in numbers for x in ws
            for i, power in enumerate((F.lit(1), F.col(c), F.col(c) * F.col(c)))]).collect()

    def level_counts(data: DataFrame, by: str, ws: Sequence[str]) -> DataFrame:
        long = data.unpivot([by, "_y", *ws], columns, "column", "level").where("level IS NOT NULL")
        return long.groupBy("column", "level", by, "_y").agg(F.count("*").alias("n"), *[F.sum(x).alias(x) for x in ws])

    totals = moments(rows, "_fold", w)
    folds = sorted({r["_fold"] for r in totals}) if fold else [0]
    size = _sums(totals, lambda r: r["_fold"], ["n"])
    n_rows = sum(v[0] for v in size.values())
    smallest = n_rows - max((v[0] for v in size.values()), default=0) if fold else n_rows
    counts = level_counts(rows, "_fold", w).cache()
    common = counts.groupBy("column", "level").agg(F.sum("n").alias("all")).where(
        F.col("column").isin(list(levels)) | (F.col("all") >= min_share * smallest))
    seen = counts.join(F.broadcast(common), ["column", "level"]).collect()   # at most 1 / min_share levels or so per folded column
    by_column = counts.groupBy("column", "_fold", "_y").agg(F.sum("n").alias("n"), *[F.sum(x).alias(x) for x in w]).collect()
    counts.unpersist()

    fields = ["n", *w]
    at_level = _sums(seen, lambda r: (r["column"], r["level"], r["_fold"], r["_y"]), fields)
    in_column = _sums(by_column, lambda r: (r["column"], r["_fold"], r["_y"]), fields)
    kept_anywhere = defaultdict(set)
    for r in seen:
        kept_anywhere[r["column"]].add(r["level"])
    number_fields = [f"{c}{x}{i}" for c in numbers for x in w for i in range(3)]
    in_class = _sums(totals, lambda r: (r["_fold"], r["_y"]), [*fields, *number_fields])
    more_levels, more_class = {}, {}
    if extra:
        further = extra[1].select(F.col(label).cast("int").alias("_y"), "held", F.lit(1.0).alias("_w0"), *[
            F.when(F.col(c).isin(list(kept_anywhere[c])), F.col(c)).when(F.col(c).isNotNull(), F.lit(OTHER)).alias(c) for c in columns],
            *[F.col(c).cast("double").alias(c) for c in numbers])
        more_levels = _sums(level_counts(further, "held", ["_w0"]).collect(), lambda r: (r["column"], r["level"], r["held"], r["_y"]), ["n"])
        more_class = _sums(moments(further, "held", ["_w0"]), lambda r: (r["held"], r["_y"]),
                           ["n", *[f"{c}_w0{i}" for c in numbers for i in range(3)]])

    def model(held: int, treatment: str) -> tuple:
        """Counts of the other folds, and of the further rows for the extra treatment."""
        t = 1 + (names.index(treatment) if treatment in names else 0)
        others = [f for f in size if not fold or f != held]
        added = treatment not in names
        rest = lambda table, *key, at: sum(table[(*key[:-1], f, key[-1])][at] for f in others if (*key[:-1], f, key[-1]) in table)
        plus = lambda table, key, at: table[key][at] if added and key in table else 0.0
        n = [rest(in_class, y, at=t) + plus(more_class, (held, y), 0) for y in (0, 1)]
        if not n[0] or not n[1]:
            return held, treatment, None, int(n[1] > 0), [], [], []
        maps, unseen, normal = [], [], []
        for c in columns:
            raw = {v: sum(rest(at_level, c, v, y, at=0) for y in (0, 1)) for v in kept_anywhere[c]}
            least = min_share * sum(size[f][0] for f in others) if c in folded else 0
            kept = [v for v, k in raw.items() if k and k >= least and not (c in folded and v == OTHER)]
            number = {v: [rest(at_level, c, v, y, at=t) + plus(more_levels, (c, v, held, y), 0) for y in (0, 1)] for v in kept}
            with_value = [rest(in_column, c, y, at=t) + sum(k[0] for (col, _, h, y2), k in more_levels.items() if added and (col, h, y2) == (c, held, y))
                          for y in (0, 1)]
            left = sum(rest(in_column, c, y, at=0) for y in (0, 1)) - sum(raw[v] for v in kept)
            distinct = len(kept) + (left > 0)
            odds = lambda one, zero: math.log((one + 1) / (with_value[1] + distinct)) - math.log((zero + 1) / (with_value[0] + distinct))
            rare = [with_value[y] - sum(number[v][y] for v in kept) if c in folded else 0.0 for y in (0, 1)]
            maps.append({v: odds(k[1], k[0]) for v, k in number.items()})
            unseen.append(odds(rare[1], rare[0]) if distinct else 0.0)
        for i, _ in enumerate(numbers):
            for y in (1, 0):
                at = len(fields) + 3 * (i * len(w) + t - 1)
                k, s, ss = (rest(in_class, y, at=at + j) + plus(more_class, (held, y), 1 + 3 * i + j) for j in range(3))
                variance = max(ss - s * s / k, 0.0) / (k - 1) if k > 1 else 0.0
                normal += [s / k if k else None, math.sqrt(variance) or LEAST_SD]
        return held, treatment, math.log(n[1] / n[0]), None, maps, unseen, normal

    models = [model(h, t) for h in folds for t in [*names, *([extra[0]] if extra else [])]]
    return df.sparkSession.createDataFrame(models, "held int, treatment string, prior double, only_class int, "
                                           "by_level array<map<string,double>>, unseen array<double>, normal array<double>")


def score_mixed_naive_bayes(df: DataFrame, models: DataFrame, columns: Sequence[str], numbers: Sequence[str], fold: str | None = None) -> DataFrame:
    """Add treatment, log_odds and prediction: each row once per treatment, by the model that held its fold out.

    ``columns`` are the folded and other level columns in the order of fitting. Where the training rows lack a
    class, log_odds is NULL and the prediction the other class.
    """
    held = F.col(fold).cast("int") if fold else F.lit(0)
    scored = df.withColumn("_held", held).join(F.broadcast(models.withColumnRenamed("held", "_held")), "_held")   # one row per fold and treatment
    terms = [F.when(F.col(c).isNull(), F.lit(0.0)).otherwise(F.coalesce(F.try_element_at(F.get("by_level", F.lit(i)), F.col(c).cast("string")),
                                                                       F.get("unseen", F.lit(i)))) for i, c in enumerate(columns)]
    for i, c in enumerate(numbers):
        mean1, sd1, mean0, sd0 = (F.get("normal", F.lit(4 * i + j)) for j in range(4))
        density = lambda mean, sd: -F.ln(sd) - F.pow((F.col(c) - mean) / sd, F.lit(2)) / 2
        terms.append(F.coalesce(density(mean1, sd1) - density(mean0, sd0), F.lit(0.0)))
    scored = scored.withColumn("log_odds", reduce(lambda a, b: a + b, terms, F.col("prior")))
    return scored.withColumn("prediction", F.coalesce((F.col("log_odds") > 0).cast("int"), "only_class")).drop(
        "_held", "prior", "only_class", "by_level", "unseen", "normal")
