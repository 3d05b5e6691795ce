"""Global orderings without a single-partition window.

Row positions, running totals and order statistics over a whole table need a
global order. A ``Window.orderBy`` without partitioning would move every row
into one task. Instead rows are split into ordered buckets (a monotone bucket
expression, or range partitions of the sort key), each bucket is numbered
on its own, and each bucket gets the total of the buckets before it from a
small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import join_null_safe
from tablewright.session import cut_lineage

DEFAULT_BUCKETS = 64
# Rows a single bucket (one window task) should hold at most, on average.
ROWS_PER_BUCKET = 1_000_000


def bucket_count(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets needed so that each holds about ``rows_per_bucket`` rows (one count action)."""
    n = df.count()
    return max(DEFAULT_BUCKETS, -(-n // rows_per_bucket))


def _names(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(df: DataFrame, order_by: Sequence[Column | str], values: dict[str, Column | str],
                   partition_by: Sequence[str] = (), bucket: Column | None = None,
                   n_buckets: int | None = None, with_group_totals: bool = False) -> DataFrame:
    """Inclusive running sums of ``values`` within ``partition_by`` in ``order_by`` order.

    ``order_by`` must be a total order (add a unique key to break ties).
    ``bucket``, when given, must be monotone in that order within a partition
    group (e.g. ``floor(u * B)`` for a uniform draw u that leads the order).
    Without it the table is range partitioned on the sort key and materialised
    in the checkpoint folder, so bucket ids stay fixed if a task is retried.
    The output keeps the input columns and adds one column per ``values`` key
    (and ``<key>_total`` per group when ``with_group_totals``).
    """
    order = _names(order_by)
    parts = list(partition_by)
    if bucket is None:
        n_buckets = n_buckets or bucket_count(df)
        ranged = df.repartitionByRange(n_buckets, *[F.col(p) for p in parts], *order)
        data = cut_lineage(ranged.withColumn("_bucket", F.spark_partition_id()))
    else:
        data = df.withColumn("_bucket", bucket.cast("int"))
    vals = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    data = data.withColumns({f"_v_{k}": c for k, c in vals.items()})

    sizes = data.groupBy(*parts, "_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in vals])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    offset_cols = {f"_o_{k}": F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)) for k in vals}
    if with_group_totals:
        offset_cols.update({f"{k}_total": F.sum(f"_s_{k}").over(whole) for k in vals})
    offsets = sizes.withColumns(offset_cols).drop(*[f"_s_{k}" for k in vals])
    if not parts:
        offsets = F.broadcast(offsets)  # one row per bucket

    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = join_null_safe(data, offsets, [*parts, "_bucket"])
    out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(within) for k in vals})
    return out.drop("_bucket", *[f"_v_{k}" for k in vals], *[f"_o_{k}" for k in vals])


def ordered_positions(df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = (),
                      bucket: Column | None = None, n_buckets: int | None = None,
                      name: str = "position", with_group_size: bool = False) -> DataFrame:
    """1-based position of each row within ``partition_by`` in ``order_by`` order."""
    out = running_totals(df, order_by, {name: F.lit(1)}, partition_by, bucket, n_buckets,
                         with_group_totals=with_group_size)
    if with_group_size:
        out = out.withColumnRenamed(f"{name}_total", "group_size")
    return out


def hash_bucket(u: Column | str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Monotone bucket of a uniform draw in [0, 1)."""
    c = F.col(u) if isinstance(u, str) else u
    return F.least(F.floor(c * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("int")


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str],
                    k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k (Spark plans a per-group limit)."""
    w = Window.partitionBy(*group_by).orderBy(*_names(order_by))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
