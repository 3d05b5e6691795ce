"""Packing documents into sequences of a fixed width, planned on the histogram of piece lengths.

Texts become token ids and are cut every ``width`` ids. Only the histogram of the pieces'
lengths, at most ``width`` numbers, reaches the driver. There, pack patterns are built for
whole lengths at a time: the longest pieces first, each into the shortest pack so far. Every
pattern owns a range of ranks of each length, so a piece finds its place by its rank.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored
from tablewright.llm.token_counts import PRE_TOKEN, check_supported
from tablewright.operators.ordering import ordered_positions

Pattern = tuple[int, list[tuple[int, int]]]


def _byte_alphabet() -> dict[str, int]:
    """Byte by printable character, as byte-level vocabularies spell them.

    Printable Latin-1 characters stand for themselves, all other bytes in turn for U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """Encoder with the vocabulary of a byte-level BPE tokenizer's JSON text."""
    check_supported(definition)
    spec, alphabet = json.loads(definition), _byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(documents: DataFrame, definition: str, width: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, ended by ``end_id`` and cut every ``width`` ids.

    Returns id, start (ids of the document before the piece), length, doc_tokens (all ids of the
    document) and ids (little-endian unsigned 32-bit numbers). NULL and empty texts consist of the end
    id alone. Rows that repeat an id, or have none, are cut one by one; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batch: pa.RecordBatch) -> dict:
        encoding = byte_level_encoding(shared.value)
        out = {"id": [], "start": [], "length": [], "doc_tokens": [], "ids": []}
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), width):
                piece = ids[start:start + width]
                for name, value in zip(out, (doc, start, len(piece), len(ids), piece.tobytes())):
                    out[name].append(value)
        return out

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def shortest_pack_first(histogram: dict[int, int], width: int) -> list[Pattern]:
    """Pack patterns for a histogram (pieces by length, 1 to ``width``).

    A pattern is (number of packs, [(length, copies), ...]). Lengths are placed longest first, each
    into the shortest packs; new packs are opened where not even these have room.
    """
    packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []   # total, order of birth, packs, runs
    born = 0

    def push(total: int, count: int, runs: list[tuple[int, int]]) -> None:
        nonlocal born
        born += 1
        heapq.heappush(packs, (total, born, count, runs))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and packs[0][0] + length <= width:
            total, _, count, runs = heapq.heappop(packs)
            used = min(count, left)
            if count > used:
                push(total, count - used, runs)
            push(total + length, used, [*runs, (length, 1)])
            left -= used
        copies = width // length
        if left >= copies:
            push(copies * length, left // copies, [(length, copies)])
        if left % copies:
            push(left % copies * length, 1, [(length, left % copies)])
    return [(count, runs) for _, _, count, runs in sorted(packs)]


def pattern_places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, last rank, packs, first sequence, offset).

    A piece of rank r lies (r - first rank) mod packs sequences after the first one, behind as many
    equal pieces as packs fit into r - first rank.
    """
    places, ranked, sequence = [], {}, 0
    for count, runs in patterns:
        offset = 0
        for length, copies in runs:
            first = ranked.get(length, 0)
            ranked[length] = first + count * copies
            places.append((length, first, ranked[length] - 1, count, sequence, offset))
            offset += length * copies
        sequence += count
    return places


def pack(pieces: DataFrame, order_by: list[str], width: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``width``.

    Sequences are numbered from 0 and filled without gaps from offset 0; none exceeds ``width``. Pieces
    of one length are told apart by their order in ``order_by``, so that a new run packs alike; pieces
    equal in all these columns may change places. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        pattern_places(shortest_pack_first(histogram, width)),
        "_length long, _first long, _last long, _packs long, _sequence long, _offset long")
    ranked = ordered_positions(pieces, order_by, partition_by=["length"], name="_rank")
    rank = F.col("_rank") - 1
    # A few rows for each of at most `width` lengths, however many pieces there are.
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & rank.between(F.col("_first"), F.col("_last")))
    behind = rank - F.col("_first")
    return placed.select(*pieces.columns, (F.col("_sequence") + behind % F.col("_packs")).alias("sequence_id"),
                         (F.col("_offset") + F.col("length") * F.floor(behind / F.col("_packs"))).alias("offset"))
