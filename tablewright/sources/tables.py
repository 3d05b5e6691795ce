"""Reading the project tables and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``; Catalyst prunes and pushes down."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write a CSV with a header line, e.g. a prediction file of keys and predictions."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def write_metrics(spark: SparkSession, path: str, metrics: dict[str, float | int | str | None]) -> DataFrame:
    """Record named run metrics (accuracy, RMSE, tree count ...) as a small table."""
    rows = [(k, None if v is None else str(v)) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "metric string, value string")
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return df


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None,
                   null_tokens: tuple[str, ...] = (), whole_texts: bool = False) -> DataFrame:
    """CSV/TSV with a header; extra missing-value tokens become NULL in string columns.

    With ``whole_texts`` quoted values may span lines and come back character for character; an empty quoted value
    is then an empty text and one without quotes NULL. Such a file is read by one task.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if whole_texts:
        # The token stands for missing values while parsing only; a quoted value never equals it.
        reader = reader.options(multiLine=True, lineSep="\n", emptyValue="", nullValue="\u0001missing")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = F.when(F.trim(c).isin(tokens), F.lit(None)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
