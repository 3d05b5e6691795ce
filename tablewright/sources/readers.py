"""Readers for raw inputs: text corpora, word-pair lexicons, text embeddings and image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import ship_package


def read_corpus(spark: SparkSession, path: str, fmt: str = "text", text_field: str = "text") -> DataFrame:
    """One document per line of text files, or the text field of JSON records, with a stable id."""
    ship_package(spark)
    if fmt == "text":
        df = spark.read.text(path).withColumnRenamed("value", "text")
    elif fmt == "json":
        df = spark.read.json(path).select(F.col(text_field).cast("string").alias("text"))
    else:
        raise ValueError("fmt must be 'text' or 'json'")
    return df.withColumn("doc_id", F.xxhash64(F.input_file_name(), F.monotonically_increasing_id()))


def read_word_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated (source, target) lines; lines without exactly two fields are dropped."""
    parts = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("p"))
    return parts.where(F.size("p") == 2).select(F.col("p")[0].alias("source"), F.col("p")[1].alias("target"))


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Text embeddings: a word followed by its numbers on each line, as (word, array<double>)."""
    parts = spark.read.text(path).select(F.split(F.trim("value"), r"\s+").alias("p")).where(F.size("p") >= 2)
    return parts.select(F.col("p")[0].alias("word"),
                        F.transform(F.slice("p", 2, F.size("p") - 1), lambda x: x.try_cast("double")).alias("vector"))


def read_images(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Image files under ``root``: (path, class_name = parent folder, class_index in sorted order,
    content bytes). Decoding is left to the image operators."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root))
    parts = F.split("path", "/")
    out = files.select("path", F.element_at(parts, -2).alias("class_name"), "content", "length")
    classes = out.select("class_name").distinct()
    classes = classes.withColumn("class_index",
                                 (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int"))  # one row per class
    return out.join(F.broadcast(classes), "class_name")
