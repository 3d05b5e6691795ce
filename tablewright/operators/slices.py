"""Vectorised functions that turn rows into long arrays, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

#: Rows of a slice at most, and bytes or array items of its first column after which it ends.
SLICE_ROWS, SLICE_ITEMS = 1000, 500_000


def sliced_udf(run: Callable[..., pd.Series], returns: str) -> Callable:
    """A pandas UDF that gives ``run`` slices of each Arrow batch, so that a task holds the results of one slice only.

    The first column must hold byte strings or arrays; their lengths decide where slices end.
    """
    def slices(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            n = len(columns[0])
            items = np.cumsum(np.fromiter(map(len, columns[0]), np.int64, n))
            cuts = np.flatnonzero(np.diff(items // SLICE_ITEMS + np.arange(n) // SLICE_ROWS)) + 1
            for start, end in zip([0, *cuts], [*cuts, n]):
                if start < end:
                    yield run(*[c.iloc[start:end] for c in columns])

    return F.pandas_udf(slices, returns)
