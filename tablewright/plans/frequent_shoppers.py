"""Shoppers who make a large part of their age band's purchases."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.callables import fold_groups
from tablewright.plans.purchases import purchases

#: A frequent shopper makes more than one in this many purchases of the band.
ONE_IN = 500


def _count(counters: pd.Series | None, rows: pd.DataFrame) -> pd.Series:
    return _trimmed(_added(counters, rows["user_id"].value_counts()))


def _added(a: pd.Series | None, b: pd.Series) -> pd.Series:
    return b if a is None else a.add(b, fill_value=0)


def _trimmed(counters: pd.Series) -> pd.Series:
    """Keep fewer than ``ONE_IN`` counters by taking the next largest count off all of them (Misra-Gries).

    Every trim takes as much off ``ONE_IN`` shoppers, so none with more than one in ``ONE_IN`` purchases can vanish.
    """
    if len(counters) < ONE_IN:
        return counters
    counters = counters - counters.nlargest(ONE_IN).iloc[-1]
    return counters[counters > 0]


def frequent_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Age band, shopper, purchases and share of the band for all shoppers above one in 500 purchases.

    A few age bands hold all rows, each with any number of shoppers. A first pass keeps under 500 counters per band,
    a second one counts the shoppers left over exactly.
    """
    rows = purchases(spark, root).select("age", "user_id")
    candidates = fold_groups(rows, ["age"], _count, lambda a, b: _trimmed(_added(a, b)), lambda c: pd.DataFrame({"user_id": c.index}), "user_id bigint")
    sizes = rows.groupBy("age").agg(F.count("*").alias("band"))
    counts = rows.join(F.broadcast(candidates), ["age", "user_id"]).groupBy("age", "user_id").agg(F.count("*").alias("purchases"))   # < 500 a band
    found = counts.join(F.broadcast(sizes), "age").where(F.col("purchases") * ONE_IN > F.col("band"))   # one row per age band
    return found.select("age", "user_id", "purchases", (F.col("purchases") / F.col("band")).alias("share"))


FREQUENT_SHOPPERS_SQL = f"""
SELECT age, user_id, count(*) AS purchases, count(*) / any_value(band) AS share
FROM purchases JOIN (SELECT age, count(*) AS band FROM purchases GROUP BY age) USING (age)
GROUP BY age, user_id HAVING count(*) * {ONE_IN} > any_value(band)
"""
