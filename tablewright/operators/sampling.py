"""Sampling and splitting keyed by hash draws, so results never depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.ordering import bucket_count, hash_bucket, ordered_positions


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holdout_split(df: DataFrame, key: Column | str, fraction: float = 0.25, seed: str = "42",
                  part: str = "part", holdout: str = "holdout", fit: str = "fit") -> DataFrame:
    """Label each row 'holdout' when u(key) < fraction, else 'fit'; also return u."""
    u = unit_hash(key, seed)
    return df.withColumn("u", u).withColumn(part, F.when(F.col("u") < fraction, F.lit(holdout)).otherwise(F.lit(fit)))


def hash_folds(df: DataFrame, key: Column | str, k: int, seed: str = "42", name: str = "fold") -> DataFrame:
    """Fold floor(k u(key)) in 0..k-1."""
    return df.withColumn(name, F.least(F.floor(unit_hash(key, seed) * k), F.lit(k - 1)).cast("int"))


def repeat_rows(df: DataFrame, repeats: int, name: str = "repeat") -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), F.lit(repeats))))


def repeated_positions(df: DataFrame, key: str, repeats: int, strata: Sequence[str] = (),
                       seed: str = "42", n_buckets: int | None = None) -> DataFrame:
    """Per repeat r, each row's 1-based position within its stratum, ordered by
    u(key || ':' || r) then key, plus the stratum size (``group_size``).

    The draw leads the order and is uniform, so ``floor(u * B)`` buckets rank
    the rows in parallel with exact global positions.
    """
    n_buckets = n_buckets or bucket_count(df)
    rep = repeat_rows(df, repeats)
    rep = rep.withColumn("_u", unit_hash(F.concat(F.col(key).cast("string"), F.lit(":"), F.col("repeat").cast("string")), seed))
    return ordered_positions(rep, ["_u", key], partition_by=[*strata, "repeat"], bucket=hash_bucket("_u", n_buckets),
                             with_group_size=True)


def undersample(df: DataFrame, key: str, label: str, majority, rate: float, seed: str = "42") -> DataFrame:
    """Keep every row outside the majority class and majority rows with u(key) < rate."""
    return df.where((F.col(label) != F.lit(majority)) | (unit_hash(key, seed) < rate))


def oversample(df: DataFrame, label: str, minority, rate: int, name: str = "copy") -> DataFrame:
    """Replicate minority rows ``rate`` times (copy 1..rate); other rows once (copy 1)."""
    n = F.when(F.col(label) == F.lit(minority), F.lit(rate)).otherwise(F.lit(1))
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), n)))


def minibatches(df: DataFrame, key: str, epochs: int, batch_size: int, seed: str = "42",
                n_buckets: int | None = None) -> DataFrame:
    """Per-epoch shuffle into batches: order by u(key || ':' || epoch), ties by key;
    batch = floor((position - 1) / batch_size)."""
    n_buckets = n_buckets or bucket_count(df)
    rep = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    rep = rep.withColumn("_u", unit_hash(F.concat(F.col(key).cast("string"), F.lit(":"), F.col("epoch").cast("string")), seed))
    pos = ordered_positions(rep, ["_u", key], partition_by=["epoch"], bucket=hash_bucket("_u", n_buckets))
    return pos.withColumn("batch", F.floor((F.col("position") - 1) / batch_size).cast("int")).drop("_u")
