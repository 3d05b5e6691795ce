"""User callables on DataFrames: per-value functions, per-group functions and custom metrics.

Built-in Column expressions are preferred; these wrappers run Python only in
Arrow batches (``pandas_udf``) or per group (``applyInPandas``), never per row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], dtype: str,
               output: str | None = None) -> DataFrame:
    """Apply a vectorised function (Series in, Series out) to one column in Arrow batches."""
    return df.withColumn(output or column, F.pandas_udf(fn, dtype)(F.col(column)))


def apply_groups(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Apply a function to each group as a pandas DataFrame (reducing or row-preserving).

    Each group is held by one task, so use it for groups of bounded size, and ``fold_groups`` for others.
    """
    return df.groupBy(*by).applyInPandas(fn, schema)


def fold_groups(df: DataFrame, by: Sequence[str], update: Callable[[Any, pd.DataFrame], Any], merge: Callable[[Any, Any], Any],
                finish: Callable[[Any], pd.DataFrame], schema: str) -> DataFrame:
    """Reduce groups of any size with Python functions, holding one batch and one state at a time.

    ``update(state, rows)`` takes the next rows of a group in (state None: the first ones), ``merge`` joins two states
    and ``finish`` turns the last one into rows of ``schema``, which lacks the ``by`` columns. Rows are sorted by group
    where they lie and not shuffled; only states are, at most one per task and group.
    """
    keys = list(by)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        """Consecutive rows of one group within a batch."""
        for batch in batches:
            if len(batch):
                codes = batch.groupby(keys, dropna=False, sort=False).ngroup()
                for _, rows in batch.groupby((codes != codes.shift()).cumsum(), sort=False):
                    yield tuple(None if pd.isna(v) else v for v in rows.iloc[0][keys]), rows

    def folded(batches: Iterator[pd.DataFrame], step: Callable[[Any, pd.DataFrame], Any]) -> Iterator[tuple[tuple, Any]]:
        at, state = None, None
        for key, rows in runs(batches):
            if at is not None and key != at:
                yield at, state
                state = None
            at, state = key, step(state, rows)
        if at is not None:
            yield at, state

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, state in folded(batches, update):
            yield pd.DataFrame([[*key, pickle.dumps(state)]], columns=[*keys, "_state"])

    def join_states(state: Any, rows: pd.DataFrame) -> Any:
        for other in map(pickle.loads, rows["_state"]):
            state = other if state is None else merge(state, other)
        return state

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, state in folded(batches, join_states):
            out = finish(state)
            for i, (name, value) in enumerate(zip(keys, key)):
                out.insert(i, name, [value] * len(out))
            yield out

    types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    states = df.sortWithinPartitions(*keys).mapInPandas(partial, f"{types}, _state binary")
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(final, f"{types}, {schema}")


class ColumnMetric(Evaluator):
    """An evaluator from an aggregate Column expression over (label, prediction) columns,
    e.g. for cross-validation with a custom metric."""

    def __init__(self, metric: Callable[[Column, Column], Column], larger_is_better: bool = True,
                 label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self.metric, self.larger, self.label, self.prediction = metric, larger_is_better, label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        value = dataset.agg(self.metric(F.col(self.label), F.col(self.prediction)).alias("m")).first()["m"]
        return float(value) if value is not None else float("nan")

    def isLargerBetter(self) -> bool:
        return self.larger


def make_scorer(metric: Callable[[Column, Column], Column], larger_is_better: bool = True,
                label: str = "label", prediction: str = "prediction") -> ColumnMetric:
    return ColumnMetric(metric, larger_is_better, label, prediction)
