"""Exact nearest rows by Euclidean distance among points of few dimensions, such as amounts and ages.

Space is cut into cells of about ``CELL_ROWS`` rows. A point is compared with the rows of its own cell, then with those of
each cell that comes closer than the neighbours found so far, so the work grows with the rows and not with their pairs.
A bounded sample places the borders between cells; it has no bearing on which rows are found. Rows at the same point are
searched for once, and only as many of them are compared as can be among the nearest. With many dimensions nearly every
cell comes close enough; ``similarity.blocked_top_k`` is the better choice there.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.similarity import TILE_SCORES, _best
from tablewright.session import work_dir
from tablewright.sources.tables import write_table

CELL_ROWS = 2048
#: One row in ``SAMPLED``, or fewer from tables so large that more than ``MOST_SAMPLED`` would come to the driver.
SAMPLED, MOST_SAMPLED = 64, 1_000_000
#: A cell's number, or (dimension, border, cells below it, cells from it on).
Cells = int | tuple[int, float, "Cells", "Cells"]


def cut_cells(points: np.ndarray, most: int, numbers: Iterator[int]) -> Cells:
    """Halve the points along their widest dimension until at most ``most`` are together; groups (dimension 0) come apart first."""
    if len(points) > most:
        spread = points.std(axis=0)
        j = 0 if spread[0] > 0 else int(spread.argmax())
        values = np.unique(points[:, j])
        if len(values) > 1:
            i = max(1, int(np.searchsorted(values, np.sort(points[:, j])[len(points) // 2])))
            border = float((values[i - 1] + values[i]) / 2)
            border = border if border > values[i - 1] else float(values[i])
            below = points[:, j] < border
            return j, border, cut_cells(points[below], most, numbers), cut_cells(points[~below], most, numbers)
    return next(numbers)


def cell_numbers(cells: Cells, points: np.ndarray) -> np.ndarray:
    """The cell of every point."""
    found = np.zeros(len(points), np.int32)

    def visit(part: Cells, rows: np.ndarray) -> None:
        if isinstance(part, int):
            found[rows] = part
        elif len(rows):
            j, border, low, high = part
            below = points[rows, j] < border
            visit(low, rows[below])
            visit(high, rows[~below])

    visit(cells, np.arange(len(points)))
    return found


def _length(sides: Iterable[np.ndarray]) -> np.ndarray:
    """Root of the summed squares, added in one order for rows and for cells, so that rounding never hides a row."""
    total = 0.0
    for side in sides:
        total = total + side * side
    return np.sqrt(total)


def cells_within(cells: Cells, points: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
    """For every point the cells of its group that are at most ``reach`` away."""
    rows_found, cells_found = [np.zeros(0, int)], [np.zeros(0, np.int32)]

    def visit(part: Cells, rows: np.ndarray, gap: np.ndarray) -> None:
        near = (gap[:, 0] <= 0) & (_length(gap[:, 1:].T) <= reach[rows])
        rows, gap = rows[near], gap[near]
        if isinstance(part, int):
            rows_found.append(rows)
            cells_found.append(np.full(len(rows), part, np.int32))
        elif len(rows):
            j, border, low, high = part
            for side, beyond in ((low, points[rows, j] - border), (high, border - points[rows, j])):
                wider = gap.copy()
                wider[:, j] = np.maximum(gap[:, j], beyond)
                visit(side, rows, wider)

    visit(cells, np.arange(len(points)), np.zeros_like(points))
    rows, numbers = np.concatenate(rows_found), np.concatenate(cells_found)
    order = np.argsort(rows, kind="stable")
    return np.split(numbers[order], np.searchsorted(rows[order], np.arange(1, len(points))))


def _search(k: int, cells: Cells | None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` nearest rows of one cell for each point; with ``cells`` also the other cells where nearer ones may be."""
    def run(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"_at": [], "_distances": [], "_ids": [], "_cells": []}, dtype=object)
        points = np.stack(asked["_at"].to_numpy())
        distances, ids = [np.zeros(0)] * len(points), [np.zeros(0, object)] * len(points)
        reach = np.full(len(points), np.inf)
        if len(rows):
            rows = rows.sort_values("_cid")
            there, names = np.stack(rows["_at"].to_numpy()), rows["_cid"].to_numpy()
            tile = max(1, TILE_SCORES // len(there))
            for start in range(0, len(points), tile):
                part = points[start:start + tile]
                away = _length(part[:, j, None] - there[None, :, j] for j in range(1, part.shape[1]))
                away[(part[:, 0, None] != there[None, :, 0]) | np.isnan(away)] = np.inf
                i, j = _best(-away, k)
                ends = np.searchsorted(i, np.arange(len(part) + 1))
                for n, (a, b) in enumerate(zip(ends, ends[1:]), start):
                    distances[n], ids[n] = away[i[a:b], j[a:b]], names[j[a:b]]
                    if b - a == k:
                        reach[n] = distances[n][-1]
        own = asked["_cell"].iloc[0]
        further = [c[c != own] for c in cells_within(cells, points, reach)] if cells is not None else [[]] * len(points)
        return pd.DataFrame({"_at": asked["_at"].to_numpy(), "_distances": distances, "_ids": ids, "_cells": further})

    return run


def nearest_rows(queries: DataFrame, corpus: DataFrame, k: int, query_id: str = "id", corpus_id: str = "id", vector: str = "vector",
                 group_by: str | None = None, exclude_self: bool = False, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest corpus rows of every query row: (group, query_id, rank, neighbour_id, score), score being the distance.

    Ties go to the smaller corpus id. ``group_by`` names a column of numbers; only rows with the same one are compared.
    ``exclude_self`` drops pairs with equal ids.
    """
    group = F.col(group_by) if group_by else F.lit(0)
    point = F.concat(F.array(group.cast("double")), F.col(vector).cast("array<double>")).alias("_at")
    q = queries.select(group.alias("_group"), F.col(query_id).alias("_qid"), point).dropna(subset=["_group"])
    c = corpus.select(group.alias("_group"), F.col(corpus_id).alias("_cid"), point).dropna(subset=["_group"])
    # A row may find itself, as often as its id is there, before the k others.
    most = k + ((c.groupBy("_group", "_cid").count().agg(F.max("count")).first()[0] or 0) if exclude_self else 0)
    first = Window.partitionBy("_at").orderBy("_cid")
    c = c.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= most).select("_at", "_cid")
    folder = work_dir(queries.sparkSession, "nearest_rows")
    c = write_table(c, f"{folder}/rows")

    n = c.count()
    every = max(SAMPLED, n // MOST_SAMPLED) if n > SAMPLED * cell_rows // 32 else 1
    cells: Cells = 0
    if n > cell_rows:
        sample = c.where(F.pmod(F.xxhash64("_at"), F.lit(every)) == 0).select("_at").toArrow()["_at"].combine_chunks()
        values = sample.flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1)
        cells = cut_cells(values[np.isfinite(values).all(axis=1)], max(1, cell_rows // every), itertools.count())

    @F.pandas_udf("int")
    def cell(points: pd.Series) -> pd.Series:
        return pd.Series(cell_numbers(cells, np.stack(points.to_numpy())) if len(points) else [], dtype="int32")

    rows = c.withColumn("_cell", cell("_at"))
    schema = f"_at array<double>, _distances array<double>, _ids array<{c.schema['_cid'].dataType.simpleString()}>, _cells array<int>"

    def search(asked: DataFrame, cells: Cells | None) -> DataFrame:
        return asked.groupBy("_cell").cogroup(rows.groupBy("_cell")).applyInPandas(_search(most, cells), schema)

    own = write_table(search(q.select("_at").distinct().withColumn("_cell", cell("_at")), cells), f"{folder}/found")
    others = search(own.select("_at", F.explode("_cells").alias("_cell")), None)
    pairs = F.arrays_zip(F.col("_distances").alias("score"), F.col("_ids").alias("neighbour_id"))
    near = own.unionByName(others).groupBy("_at").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, most).alias("_near"))   # one item per cell searched
    if exclude_self:
        q = q.join(near, "_at").withColumn("_near", F.filter("_near", lambda x: ~x["neighbour_id"].eqNullSafe(F.col("_qid"))))
    else:
        q = q.join(near, "_at")
    found = q.select("_group", "_qid", F.inline(F.slice("_near", 1, k)))
    w = Window.partitionBy("_group", "_qid").orderBy("score", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        *([F.col("_group").alias(group_by)] if group_by else []), F.col("_qid").alias(query_id), F.col("rank").cast("int"), "neighbour_id", "score")
