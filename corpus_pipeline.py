"""Corpus pipeline: from raw documents to a training mix, as a chain of stages.

Each stage is a function of (spark, documents, folder of tables). It works on everything that
the stage before it kept and returns the documents that go on, with the same columns; the
last one adds how often the mix takes each document. ``run`` writes every stage's result as
Parquet and starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontamination, mixing, quality_classifier, simhash, suffix_dedup
from tablewright.llm.batches import stored, without
from tablewright.sources.tables import read_table


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below 0.7; rows without an id stay."""
    weights = quality_classifier.fit_from_labels(documents, read_table(spark, root, "labels"))
    return without(documents, quality_classifier.classify(documents, weights, threshold=0.7).where("predicted = 0"))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group within 3 differing SimHash bits over 3-word shingles."""
    return simhash.drop_near_duplicates(documents, shingle=3, max_distance=3)


def cut_repeated_strings(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Cut every 200-byte string that occurs more than once out of the texts; no document is dropped."""
    cleaned = suffix_dedup.clean_documents(documents, length=200)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a ten-word passage of a benchmark item; rows without an id stay."""
    found = decontamination.find_passages(documents, read_table(spark, root, "benchmark"), window=10)
    return without(documents, found.where("n_hit > 0"))


def mix_by_source(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that the source mix takes, with ``copies`` (how often) and ``taken`` (words, repeats counted).

    Rows that repeat an id are taken as often as the one of them taken most. Columns of these two
    names are replaced.
    """
    mixed = mixing.mix_sources(documents).where("taken > 0")
    shares = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    size = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))
    joined = documents.drop("copies", "taken").alias("d").join(
        shares.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")))
    return joined.select("d.*", "copies", (F.col("copies") * size).cast("long").alias("taken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of the folder ``root``."""
    documents = read_table(spark, root, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), name.lower().replace(" ", "-"))
    return documents
