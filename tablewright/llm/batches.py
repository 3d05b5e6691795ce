"""Helpers shared by the corpus operators: Arrow batches, row keys and work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import ship_package, work_dir


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it returns the output columns by name.

    Batches are cut by rows and bytes by Spark, so a task never holds its whole partition.
    """
    ship_package(df.sparkSession)
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn(batch)
                yield pa.RecordBatch.from_arrays(
                    [out[f.name].cast(f.type) if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], f.type)
                     for f in types], schema=types)

    return df.mapInArrow(run, schema)


def without(documents: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents whose id is not in ``ids``; rows without an id stay."""
    return documents.join(ids.select(id_col).distinct(), id_col, "left_anti").select(*documents.columns)


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a string column, NULL as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
