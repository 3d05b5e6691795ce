"""Reading review files, labelled and unlabelled, into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import stack_splits
from tablewright.session import work_dir
from tablewright.sources.tables import read_delimited, write_table


def review_table(spark: SparkSession, train_files: str, test_files: str) -> DataFrame:
    """review_id, split, sentiment (NULL on test rows) and review from tab-separated files with quoted texts.

    Train files have the columns id, sentiment and review, test files id and review. The typed table is written.
    """
    train = read_delimited(spark, train_files, "\t", "id long, sentiment int, review string", whole_texts=True)
    test = read_delimited(spark, test_files, "\t", "id long, review string", whole_texts=True)
    both = stack_splits(train, test).select(F.col("id").alias("review_id"), "split", "sentiment", "review")
    return write_table(both, f"{work_dir(spark, 'review_table')}/reviews")
