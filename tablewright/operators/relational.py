"""Relational helpers: unpivoting, bounded broadcasts, keyed lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that operators broadcast after checking its size.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger tables stay shuffle joins.

    The count is an action, so pass small fitted tables (levels, vocabularies,
    statistics), cached when they are expensive to recompute.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
            name: str = "column", value: str = "value", cast: str | None = "string") -> DataFrame:
    """Long form ``(ids..., name, value)`` of ``columns``; values cast to one type."""
    cols = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    wide = df.select(*[F.col(i) for i in ids], *cols)
    return wide.unpivot(list(ids), list(columns), name, value)


def stack_splits(train: DataFrame, test: DataFrame, split_col: str = "split") -> DataFrame:
    """Union train and test by name; columns missing on one side become NULL."""
    return (train.withColumn(split_col, F.lit("train"))
            .unionByName(test.withColumn(split_col, F.lit("test")), allowMissingColumns=True))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right side's key columns are dropped.

    Right keys are renamed first, so a table joined with an aggregate of itself
    never hits an ambiguous self-join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    return left.join(renamed, on=cond_all, how=how).drop(*[f"__r_{k}" for k in keys])


def normalize_schema(df: DataFrame, casts: dict[str, str] | None = None) -> DataFrame:
    """Lower-case column names and cast chosen columns; unparseable values become NULL
    (``try_cast``) instead of failing the job."""
    out = df.toDF(*[c.lower() for c in df.columns])
    for name, dtype in (casts or {}).items():
        out = out.withColumn(name, F.col(name).try_cast(dtype))
    return out


def sort_rows(df: DataFrame, by: Sequence[Column | str], limit: int | None = None) -> DataFrame:
    """Rows in order (ties broken by the given columns only); the first ``limit`` rows when set
    (Spark plans a distributed top-n)."""
    out = df.orderBy(*by)
    return out.limit(limit) if limit is not None else out


def unstack_splits(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame]:
    """The train and test rows of a stacked table."""
    return df.where(F.col(split_col) == "train"), df.where(F.col(split_col) == "test")


def attach_labels(items: DataFrame, labels: DataFrame, key: Sequence[str] | str,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left lookup of labels by key; the label table is broadcast only after its size is checked."""
    return items.join(broadcast_if_small(labels, max_broadcast_rows), on=key, how="left")


def compare_levels(df: DataFrame, columns: Sequence[str], split_col: str = "split") -> DataFrame:
    """Level counts per side of a train / test table, flagging levels seen on one side only."""
    long = df.select(split_col, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [split_col], list(columns), "column", "level")
    counts = long.groupBy("column", "level").agg(
        F.count_if(F.col(split_col) == "train").alias("n_train"),
        F.count_if(F.col(split_col) == "test").alias("n_test"))
    return counts.withColumn("one_sided", (F.col("n_train") == 0) != (F.col("n_test") == 0))


def group_summary(df: DataFrame, by: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Pivot-table style summary: named aggregate expressions per group (partial aggregation)."""
    return df.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])


def one_hot_columns(df: DataFrame, column: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per given level (none dropped); NULL or unseen values are 0 everywhere."""
    name = prefix or column
    return df.withColumns({f"{name}_{lv}": F.coalesce((F.col(column) == F.lit(lv)).cast("int"), F.lit(0))
                           for lv in levels})
