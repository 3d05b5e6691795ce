"""Corpus jobs over folders of Parquet tables, each with fixed production settings.

Every job is a function of (spark, folder) that applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (decontamination, html_text, mixing, packing, perplexity, quality_classifier, simhash,
                             substring_dedup, suffix_dedup, token_counts, warc)
from tablewright.sources.tables import read_table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of all sources, weighted 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE token counts; the tokenizer's folder is named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return token_counts.token_counts(read_table(spark, root, "documents"), definition, limit=1024)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def known_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Removes 50-word passages that an earlier document has; digest of what is kept."""
    found = substring_dedup.remove_known_passages(read_table(spark, root, "documents"), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Removes 200-byte strings that occur more than once; digest of what is kept."""
    found = suffix_dedup.remove_repeated_strings(read_table(spark, root, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Classifier score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, root, "documents")
    weights = quality_classifier.fit_from_labels(documents, read_table(spark, root, "labels"))
    scored = quality_classifier.classify(documents, weights, threshold=0.7)
    return scored.select("doc_id", quality_classifier.held_out().alias("held_out"), "score", "predicted")


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and perplexity-band verdict of every document."""
    return perplexity.judge_quality(read_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Writes every page to WARC archives and lists the records read back from them."""
    records = warc.archive_pages(read_table(spark, root, "pages"))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without menus, adverts and other surroundings."""
    return html_text.extract_text(read_table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens; the tokenizer's folder is named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(read_table(spark, root, "documents"), file.read(), width=1024)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "start", "ids_crc32"], width=1024)
