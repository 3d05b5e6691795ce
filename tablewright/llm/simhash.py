"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints within ``max_distance`` bits agree in at least one of ``max_distance + 1``
equal blocks, so each distinct fingerprint is sent to one group per block. Within a group
the fingerprints form a binary trie. Pairs of trie nodes are walked together from the root,
adding up differing bits, and a pair is given up once it exceeds the budget or once both
nodes are known to be connected. Groups that hold very many fingerprints are first split
again by the blocks of the remaining bits, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.batches import map_batches, stored, utf8, without
from tablewright.llm.components import connected_components

SEED = 42
#: Fingerprints in one group above which the group is split by further blocks.
CROWDED = 20_000
#: Trie node pairs walked at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 19
#: Row v holds the eight bits of byte value v, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (id, fp: long) with the fingerprint of every document; NULL text has no words."""

    def run(batch: pa.RecordBatch) -> dict:
        values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
        return {"id": batch["id"], "fp": pa.array(values.view(np.int64))}

    rows = documents.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    return map_batches(rows, run, "id long, fp long")


def _components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels (least member) after joining the members a[i] and b[i]."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(shorter := label[label], label):
            label = shorter
    return label


def trie_components(keys: np.ndarray, fps: np.ndarray, budget: int) -> np.ndarray:
    """Index of the least member of each row's component.

    ``fps`` are distinct within a key and sorted by (key, fp), so a trie node is a range of
    rows that share a key and their upper bits. Rows are linked if they share a key and
    differ in at most ``budget`` bits.
    """
    n = len(fps)
    label = np.arange(n)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], n]
    some = ends - starts > 1
    first = np.stack([starts[some], ends[some], starts[some], ends[some], np.zeros(some.sum(), np.int64)])
    stack, ones_before = [(63, first)], {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        change = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        a0, a1, b0, b1, errors = pairs
        joined = (change[a0] == change[a1 - 1]) & (change[b0] == change[b1 - 1]) & (label[a0] == label[b0])
        a0, a1, b0, b1, errors = pairs[:, ~joined]
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            x, y = a0[leaves], b0[leaves]
            near = np.bitwise_count(fps[x] ^ fps[y]) <= budget
            label = _components(n, x[near], y[near], label)
            a0, a1, b0, b1, errors = (v[~leaves] for v in (a0, a1, b0, b1, errors))
        if bit < 0 or not len(a0):
            continue
        if bit not in ones_before:
            ones_before[bit] = np.r_[0, np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), dtype=np.int32)]
        ones = ones_before[bit]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        parts = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1),
                 tuple(v[~same] for v in (am, a1, b0, bm, errors + 1))]
        below = np.concatenate([np.stack(p) for p in parts], axis=1)
        size_a, size_b = below[1] - below[0], below[3] - below[2]
        alone = (below[0] == below[2]) & (size_a == 1)
        below = below[:, (size_a > 0) & (size_b > 0) & ~alone & (below[4] <= budget)]
        if below.shape[1]:
            stack.append((bit - 1, below))
    return label


def _linked(batches: Iterator[pd.DataFrame], budget: int) -> Iterator[pd.DataFrame]:
    """Links of a partition sorted by (key, fp), a run of whole groups at a time."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        label = trie_components(keys, fps, budget)
        moved = label != np.arange(len(label))
        signed = fps.view(np.int64)
        return pd.DataFrame({"u": signed[moved], "v": signed[label[moved]]})

    keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.r_[keys, batch["key"].to_numpy()]
        fps = np.r_[fps, batch["fp"].to_numpy().view(np.uint64)]
        cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if cut >= 50_000:
            yield links(keys[:cut], fps[:cut])
            keys, fps = keys[cut:], fps[cut:]
    if len(keys):
        yield links(keys, fps)


def _block_keys(bits: Column, width: int, blocks: int, *prefix: Column) -> Column:
    """Array of (key, rest), one per block of the lowest ``width`` bits.

    ``key`` stands for the block's number and value; ``rest`` holds the bits outside it, rotated down.
    """
    found, at = [], 0
    for i in range(blocks):
        size = width // blocks + (i < width % blocks)
        value = F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << size) - 1))
        turn = (at + size) % 64
        rest = F.shiftrightunsigned(bits, turn).bitwiseOR(F.shiftleft(bits, 64 - turn)) if turn else bits
        found.append(F.struct(F.xxhash64(*prefix, F.lit(i), value).alias("key"), rest.alias("rest")))
        at += size
    return F.array(*found)


def fingerprint_links(distinct: DataFrame, max_distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Returns a spanning forest of each group, not all of its pairs. ``max_distance`` is at most 15.
    """
    blocks = max_distance + 1
    keyed = distinct.select("fp", F.inline(_block_keys(F.col("fp"), 64, blocks)))
    # Two near fingerprints in a crowded group also agree in a block of the remaining bits.
    full = keyed.groupBy("key").count().where(F.col("count") > crowded).select("key", F.lit(True).alias("full"))
    finer = _block_keys(F.col("rest"), 64 - 64 // blocks - (64 % blocks > 0), blocks, F.col("key"))
    split = keyed.join(full, "key", "left").select(
        "fp", F.explode(F.when(F.col("full"), finer.getField("key")).otherwise(F.array("key"))).alias("key"))
    rows = split.repartition("key").sortWithinPartitions("key", F.shiftrightunsigned("fp", 1), "fp")
    return rows.mapInPandas(lambda batches: _linked(batches, max_distance), "u long, v long").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """One row per document: id, its fingerprint (long) and component_id.

    ``component_id`` is the smallest id that the document reaches through fingerprints that
    differ in at most ``max_distance`` bits, itself included. Documents without words share
    fingerprint 0. Rows with a NULL id are returned and grouped, but never name a group
    unless all of its ids are NULL. Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("id").alias("least"))
    component = connected_components(fingerprint_links(classes.select("fp"), max_distance))
    placed = classes.join(component, classes.fp == component.node, "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    names = stored(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component-names")
    named = placed.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component, all columns.

    Of rows that repeat an id one stays. Rows without an id stay unless their text repeats.
    """
    found = near_duplicates(documents, id_col, text_col, shingle, max_distance)
    left = without(documents, found.where(F.col(id_col) > F.col("component_id")), id_col)
    rows = left.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("same"))
    return rows.dropDuplicates(["id", "same"]).select("row.*")
