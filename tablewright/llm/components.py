"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import stored


def _with_minimum(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the least node among u and its neighbours v."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (u, v: long) to the least node it can reach.

    Returns (node, component). Each pass attaches larger neighbours to the least one
    (large star), then smaller neighbours likewise (small star), until no link changes;
    the number of passes grows with the logarithm of the component size. Only per-node
    minima are aggregated, so a node with very many links is combined map-side.
    Links from a node to itself and NULL ends are ignored; an empty table gives no rows.
    """
    current = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                  F.least("u", "v").alias("v")).distinct(), "links")
    signature = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _with_minimum(large)
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        current = stored(small, "links")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == signature:
            break
        signature = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
