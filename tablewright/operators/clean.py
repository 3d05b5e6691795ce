"""Cleaning: recoding, sentinel NULLs, imputers, capping and rare-level folding.

``fit_*`` functions compute state from the rows they are given (train rows)
and return it as a small DataFrame or a bounded Python value; ``apply_*``
functions extend the lazy plan with that state, unchanged for new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.profile import exact_quantiles
from tablewright.operators.relational import join_null_safe


def add_missing_flags(df: DataFrame, columns: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """0/1 flag per column, taken before any imputation."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in columns})


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-NULL value of each column (ties: lowest), via a distributed top-1."""
    def mode(c: str):
        top = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("_n"))
               .orderBy(F.col("_n").desc(), F.col(c)).limit(1).collect())
        return c, (top[0][c] if top else None)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(columns)))) as pool:
        return dict(pool.map(mode, columns))


def apply_fill(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs with fitted constants (modes, means or literals such as 'Unavailable')."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


def fit_group_means(df: DataFrame, column: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Mean of ``column`` per group; groups whose values are all NULL get NULL."""
    return df.groupBy(*by).agg(F.avg(column).alias(name or f"{column}_group_mean"))


def fit_group_medians(df: DataFrame, column: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Exact median of ``column`` per group (no group is held whole by one task)."""
    return exact_quantiles(df, column, {name or f"{column}_group_median": 0.5}, by)


def apply_group_fill(df: DataFrame, column: str, stats: DataFrame, by: Sequence[str], stat: str,
                     fallback: Column | None = None) -> DataFrame:
    """Fill NULLs of ``column`` from a per-group statistic joined on the group keys."""
    j = join_null_safe(df, stats.select(*by, stat), by, how="left")
    filled = F.coalesce(F.col(column), F.col(stat), fallback) if fallback is not None else \
        F.coalesce(F.col(column), F.col(stat))
    return j.withColumn(column, filled.cast(df.schema[column].dataType)).drop(stat)


def fit_rare_levels(df: DataFrame, columns: Sequence[str], min_share: float = 0.05) -> dict[str, list[str]]:
    """Levels of each column whose share of rows is at least ``min_share``.

    At most 1 / min_share levels per column can pass, so the fitted state is
    bounded whatever the data size.
    """
    n = df.count()
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "column", "level")
    counts = long.groupBy("column", "level").agg(F.count("*").alias("n"))
    kept = counts.where(F.col("n") >= F.lit(min_share) * F.lit(n)).collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in kept:
        if r["level"] is not None:
            out[r["column"]].append(r["level"])
    return out


def apply_rare_levels(df: DataFrame, kept: dict[str, list[str]], other: str = "Other") -> DataFrame:
    """Values outside the kept levels (rare or unseen) become ``other``."""
    return df.withColumns({c: F.when(F.col(c).isin(levels), F.col(c)).otherwise(F.lit(other))
                           for c, levels in kept.items()})
