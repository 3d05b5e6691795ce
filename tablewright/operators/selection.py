"""Feature selection: information gain, constant and correlated feature screens."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def information_gain(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """gain = H(label) - sum_v p(v) H(label | v) in nats per feature, NULL a level; ranked.

    Counts come from one unpivot and aggregate; the ranking runs over one row
    per feature.
    """
    long = df.select(label, *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        [label], list(features), "feature", "level")
    cell = long.groupBy("feature", "level", label).agg(F.count("*").alias("c"))
    by_level = Window.partitionBy("feature", "level")
    cell = cell.withColumn("nv", F.sum("c").over(by_level))
    lv = cell.groupBy("feature", "level").agg(
        F.first("nv").alias("nv"), (-F.sum(F.col("c") / F.col("nv") * F.ln(F.col("c") / F.col("nv")))).alias("hv"))
    cls = [r["c"] for r in df.groupBy(label).agg(F.count("*").alias("c")).collect()]  # one row per class
    n = float(sum(cls))
    h = -sum(c / n * math.log(c / n) for c in cls if c)
    gain = lv.groupBy("feature").agg((F.lit(h) - F.sum(F.col("nv") / F.lit(n) * F.col("hv"))).alias("gain"))
    one_per_feature = Window.orderBy(F.col("gain").desc(), "feature")  # one row per feature
    return gain.withColumn("rank", F.row_number().over(one_per_feature).cast("int"))


def correlated_drop(corr: dict[tuple[str, str], float], columns: Sequence[str], cutoff: float = 0.7
                    ) -> tuple[dict[str, float], set[str]]:
    """Repeatedly take the remaining pair with the largest |r| above ``cutoff`` and drop
    the member with the larger mean |r| to the other remaining columns (ties: the
    alphabetically later). Works on the small pair table only.

    Returns (mean |r| over all columns including itself, dropped set).
    """
    cols = sorted(columns)

    def r(a: str, b: str) -> float:
        if a == b:
            return 1.0
        v = corr.get((a, b), corr.get((b, a)))
        return 0.0 if v is None else abs(v)

    mean_all = {c: sum(r(c, o) for o in cols) / len(cols) for c in cols}
    remaining = list(cols)
    dropped: set[str] = set()
    while True:
        best = None
        for i, a in enumerate(remaining):
            for b in remaining[i + 1:]:
                v = r(a, b)
                if v > cutoff and (best is None or v > best[0]):
                    best = (v, a, b)
        if best is None:
            break
        _, a, b = best

        def mean_rest(c: str) -> float:
            others = [o for o in remaining if o != c]
            return sum(r(c, o) for o in others) / len(others) if others else 0.0

        ma, mb = mean_rest(a), mean_rest(b)
        victim = a if ma > mb else b if mb > ma else max(a, b)
        dropped.add(victim)
        remaining.remove(victim)
    return mean_all, dropped
