"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight, but at most ``max_epochs`` times its
own words; what a capped source leaves is shared again. A source first contributes all of
its documents as often as whole epochs fit its target. The remaining fraction goes to the
documents with the smallest exponential keys ``-ln(u) / quality`` (Efraimidis-Spirakis), up
to the rest of the word budget. ``u`` comes from a hash of the id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import stored
from tablewright.operators.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0


def text_quality(text: Column) -> Column:
    """Share of a text's first-to-last characters that are not symbols or digits, at least 0.05."""
    noise = F.length(text) - F.length(F.translate(text, "#*$%&|<>!{}[]\\^~=_@0123456789", ""))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(noise / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word target of every source in ``sizes`` (source, source_size).

    Sources take ``weights`` in turn in code-point order, NULL last. With r = cap / weight, the
    capped sources are those with the smallest r. In ascending r, the first source whose share of
    the words left by those before it stays below its cap sets the level for itself and all after it.
    """
    position = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"),
        F.element_at(cycle, ((F.row_number().over(position) - 1) % len(weights) + 1).cast("int")).alias("weight"))
    ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left)
    free = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
                            .over(Window.partitionBy()))
    share = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return free.select("source", "source_size", share.alias("target"))


def mix_sources(documents: DataFrame, quality: Column | None = None, weights: Sequence[float] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS, seed: int = 42, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies and taken.

    ``size`` counts the words of the text (NULL: none) and ``taken`` the words that the mix
    takes, repeats counted; a document is taken whole, so a source ends within half a document
    of its target. ``quality`` is a positive weight that favours a document in the fractional
    epoch. Rows that repeat an id are sampled in a fixed order. Empty documents take nothing; a
    source without words has target 0. Further columns are ignored.
    """
    text = F.col(text_col)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(u) / (text_quality(text) if quality is None else quality)).alias("key")), "mixing")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    # Keys are positive, so the running sum per source orders documents by key.
    running = running_totals(rows, ["key", "id", "size"], {"upto": F.col("size")}, ["source"])
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budget = F.col("target") - epochs * F.col("source_size")
    extra = F.when(F.col("upto") - F.col("size") / 2 <= budget, 1).otherwise(0)
    copies = F.when(F.col("source_size") > 0, epochs + F.when(budget > 0, extra).otherwise(0)).otherwise(0)
    joined = running.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    return joined.select(F.col("id").alias(id_col), F.col("r.source").alias(source_col), "size", "source_size",
                         "target", copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))
