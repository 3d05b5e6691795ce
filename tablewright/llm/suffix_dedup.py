"""Remove byte strings that occur more than once, by blockwise suffix sorting.

Sorting all suffixes of a corpus at once needs many times its size. As in difference-cover
sorting, a sample of positions is chosen such that any two equal strings of the wanted length
have a sampled position at the same offset: here the anchors of ``repeats``, which depend on
content, so one position in about 85 is enough. A suffix bucket holds the strings around one
anchor. Its cover blocks, aligned to the anchor, are ranked once; then one offset is sorted at
a time, and long ties are settled by the blocks' ranks instead of by reading on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches
from tablewright.llm.repeats import Passages, anchor_runs, covered, with_spans

LENGTH = 200
BLOCK = 32
#: Fragments that one task sorts together: about 20 MB of aligned text at the default length.
FRAGMENTS = 50_000


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Dense rank of each row by the given columns of numbers or fixed-length byte strings."""
    order = np.lexsort(columns)
    change = np.zeros(len(order), bool)
    for column in columns:
        there = column[order]
        change[1:] |= there[1:] != there[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(change)
    return ranks


def _repeated(contents: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Fragment and window number of every window that two of the fragments share."""
    room = length - gram
    width = -(-(2 * length - gram) // BLOCK) * BLOCK
    aligned = np.zeros((len(contents), width), np.uint8)
    first, windows = np.empty(len(contents), np.int64), np.empty(len(contents), np.int64)
    for i, content in enumerate(contents):
        symbols = np.frombuffer(content, np.uint8)
        first[i] = room - anchor_runs(symbols[:length].astype(np.uint64), length, gram)[3][0]
        windows[i] = len(symbols) - length + 1
        aligned[i, first[i]:first[i] + len(symbols)] = symbols

    def strings(rows: np.ndarray | slice, start: int, stop: int) -> np.ndarray:
        return np.ascontiguousarray(aligned[rows, start:stop]).view(f"S{stop - start}").ravel()

    cover = [_ranks(strings(slice(None), at, at + BLOCK)) for at in range(0, width, BLOCK)]
    found, numbers = [], []
    for offset in range(room + 1):
        rows = np.flatnonzero((first <= offset) & (offset < first + windows))
        low, high = -(-offset // BLOCK), (offset + length) // BLOCK
        ties = [cover[k][rows] for k in range(low, high)]
        for part in ((), ((offset, low * BLOCK), (high * BLOCK, offset + length))):
            keys = ties + [strings(rows, a, b) for a, b in part if a < b]
            if not len(rows) or not keys:
                continue
            ranks = _ranks(*keys)
            again = np.bincount(ranks)[ranks] > 1
            rows, ties = rows[again], [ranks[again]]
        found.append(rows)
        numbers.append(offset - first[rows])
    return np.concatenate(found), np.concatenate(numbers)


def shared_windows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Numbers of the windows that another fragment has, by fragment; whole anchor groups at a time."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found, numbers = _repeated(rows["content"].tolist(), length, anchor_gram(length))
        order = np.argsort(found, kind="stable")
        which, starts = np.unique(found[order], return_index=True)
        parts = np.split(numbers[order], starts[1:]) if len(which) else []
        return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[which], "frag": rows["frag"].to_numpy()[which],
                             "numbers": pd.Series(parts, dtype=object)})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = int(np.searchsorted(held["anchor"], held["anchor"].iloc[-1])) if len(held) else 0
        if cut >= FRAGMENTS:
            yield compare(held.iloc[:cut])
            held = held.iloc[cut:]
    if held is not None and len(held):
        yield compare(held)


def anchor_gram(length: int) -> int:
    """Anchor size for a window: the largest power of two up to a sixth of it."""
    return 1 << (max(1, length // 6).bit_length() - 1)


def repeated_bytes(length: int) -> Passages:
    """Byte strings of ``length`` that start at two places or more."""
    return Passages(words=False, length=length, gram=anchor_gram(length), earlier_only=False, compare=shared_windows)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                            crowded: int = FRAGMENTS) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept (its remaining bytes).

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts anywhere else,
    in the same document or another; overlapping copies count, and the input decides, not what is
    left. So every copy goes, the first included. NULL texts are empty; repeated rows are copies
    of each other. Further columns are ignored.
    """
    kind = repeated_bytes(length)

    def run(batch: pa.RecordBatch) -> dict:
        out = {"id": batch["id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch["text"], batch["spans"]):
            text = np.frombuffer(text.as_py(), np.uint8)
            gone = covered(len(text), spans.as_py())
            out["n_bytes"].append(len(text))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])))
            out["kept"].append(text[~gone].tobytes())
        return out

    found = with_spans(documents, kind, id_col, text_col, crowded).drop("others")
    return map_batches(found, run, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed(
        "id", id_col)


def clean_documents(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                    crowded: int = FRAGMENTS) -> DataFrame:
    """All documents and columns, their texts without the strings that ``remove_repeated_strings`` finds.

    A character goes if any of its bytes goes, so texts stay valid UTF-8. NULL texts come back empty.
    """
    found = with_spans(documents, repeated_bytes(length), id_col, text_col, crowded)

    def run(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, spans in zip(batch["text"], batch["spans"]):
            text = text.as_py()
            if spans.is_valid:
                symbols = np.frombuffer(text, np.uint8)
                character = np.cumsum(symbols & 0xC0 != 0x80) - 1
                gone = np.bincount(character, covered(len(text), spans.as_py())) > 0
                text = symbols[~gone[character]].tobytes()
            texts.append(text.decode("utf-8", "replace"))
        return {"id": batch["id"], "text": texts, "others": batch["others"]}

    cleaned = map_batches(found, run, f"id long, text string, others {found.schema['others'].dataType.simpleString()}")
    place = {id_col: F.col("id"), text_col: F.col("text")}
    return cleaned.select(*[place.get(c, F.col(f"others.`{c}`")).alias(c) for c in documents.columns])
