"""Vector-table operators: embedding lookup tables and document embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.vectors import gaussian_noise_vector


def embedding_table(vocab: DataFrame, vectors: DataFrame, dim: int, sd: float = 0.6,
                    word: str = "token", id_col: str = "id") -> tuple[DataFrame, int]:
    """Per vocabulary id: the pretrained vector of its word, or reproducible N(0, sd^2) noise
    for a word without one. Returns the table and how many words had a vector."""
    v = vectors.select(F.col("word").alias(word), F.col("vector").cast("array<double>").alias("_pre"))
    joined = vocab.select(id_col, word).join(v, word, "left")
    table = joined.select(id_col, word, F.coalesce("_pre", gaussian_noise_vector(word, dim, sd)).alias("vector"),
                          F.col("_pre").isNotNull().alias("pretrained"))
    covered = joined.where(F.col("_pre").isNotNull()).count()
    return table, covered
