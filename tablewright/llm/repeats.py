"""Exact search for passages of a fixed length that occur more than once in a corpus.

Shipping every window of a corpus would cost far more than the corpus itself. Instead each
window of ``length`` symbols is represented by its anchor: the gram inside it with the
smallest hash. Equal windows have equal anchors at equal places, and neighbouring windows
mostly share theirs, so one row stands for a whole fragment of windows.

1. Fragments whose anchor occurs once hold no repeat and are dropped.
2. If all fragments around an anchor are alike, all of their windows repeat.
3. Only where fragments differ (at the edges of passages and around edits) is one copy of
   each distinct fragment sent to its anchor's group and compared window by window, by the
   method that the caller passes.
4. Anchors with very many distinct fragments are compared by window fingerprints, which
   spread over all tasks, so no group grows with the corpus.

Fragments are told apart by two 64-bit hashes of their contents. A row is known by its id and a
64-bit hash together, so documents with different ids never share a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewright.llm.batches import map_batches, stored, utf8

#: Windows looked at together, which bounds memory for very long documents.
PIECE = 1 << 20
#: Low bits of an anchor's sort key that hold its place in the piece, so ties go to the left.
PLACES = np.uint64((1 << 21) - 1)
LAST = (1 << 63) - 1


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``words``: symbols are white-space separated words, otherwise UTF-8 bytes. ``length`` is the
    window in symbols and ``gram`` (a power of two, at most half of it) the anchor's size.
    ``earlier_only``: a window counts if it also starts in a document with a smaller id, otherwise
    if it also starts anywhere else. ``compare`` maps the fragments of one or more whole anchor
    groups to the window numbers that count.
    """

    words: bool
    length: int
    gram: int
    earlier_only: bool
    compare: Callable[[Iterator[pd.DataFrame], int], Iterator[pd.DataFrame]]

    def symbols(self, text: bytes) -> tuple[list[bytes] | bytes, np.ndarray]:
        if not self.words:
            return text, np.frombuffer(text, np.uint8).astype(np.uint64)
        words = text.split()
        return words, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def content(self, symbols: list[bytes] | bytes, start: int, stop: int) -> bytes:
        return b" ".join(symbols[start:stop]) if self.words else symbols[start:stop]


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every ``gram`` consecutive symbols, by doubling."""
    h = (symbols + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < gram:
        h = h[:-size] * np.uint64(0xD6E8FEB86659FD93) + h[size:]
        h ^= h >> np.uint64(31)
        size *= 2
    return h * np.uint64(0xFF51AFD7ED558CCD)


def anchor_runs(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window, number of windows, the anchor's hash and place."""
    hashes = gram_hashes(symbols, gram)
    per_window, windows = length - gram + 1, len(symbols) - length + 1
    keys = np.full(-(-len(hashes) // per_window) * per_window, np.iinfo(np.uint64).max)
    keys[:len(hashes)] = (hashes & ~PLACES) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keys.reshape(-1, per_window)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(from_here[:windows], to_here[per_window - 1:per_window - 1 + windows]) & PLACES).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return starts, np.diff(np.r_[starts, windows]), hashes[anchor[starts]], anchor[starts]


def fragments(documents: DataFrame, kind: Passages) -> DataFrame:
    """Rows (uid, doc, anchor, frag, start, windows) for every run of windows in (uid, doc, text)."""
    width = kind.length - 1

    def run(batch: pa.RecordBatch) -> dict:
        found = {"uid": [], "doc": [], "anchor": [], "frag": [], "start": [], "windows": []}
        for uid, doc, text in zip(batch["uid"].to_pylist(), batch["doc"].to_pylist(), batch["text"]):
            _, symbols = kind.symbols(text.as_py())
            for at in range(0, len(symbols) - width, PIECE):
                piece = symbols[at:at + PIECE + width]
                starts, windows, anchors, _ = anchor_runs(piece, kind.length, kind.gram)
                view = memoryview(piece if kind.words else piece.astype(np.uint8))
                found["frag"].append(np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in zip(
                    starts.tolist(), (starts + windows + width).tolist())), np.uint64, len(starts)).view(np.int64))
                found["uid"].append(np.full(len(starts), uid))
                found["doc"].append(np.full(len(starts), doc))
                found["anchor"].append(anchors.view(np.int64))
                found["start"].append(starts + at)
                found["windows"].append(windows)
        return {k: np.concatenate(v).astype(np.int64) if v else [] for k, v in found.items()}

    return map_batches(documents, run, "uid long, doc long, anchor long, frag long, start long, windows long")


def _distinct_fragments(unlike: DataFrame, documents: DataFrame, kind: Passages) -> DataFrame:
    """Each distinct fragment with its content: anchor, frag, first, copies, content."""
    one = unlike.groupBy("anchor", "frag").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies"), F.min(F.struct("uid", "doc", "start", "windows")).alias("o"))
    wanted = one.groupBy(F.col("o.uid").alias("uid"), F.col("o.doc").alias("doc")).agg(F.collect_list(F.struct(
        "anchor", "frag", "first", "copies", F.col("o.start").alias("start"), F.col("o.windows").alias("windows"))).alias("cuts"))

    def run(batch: pa.RecordBatch) -> dict:
        rows = {"anchor": [], "frag": [], "first": [], "copies": [], "content": []}
        for text, cuts in zip(batch["text"], batch["cuts"]):
            text = text.as_py()
            symbols = text.split() if kind.words else text
            for cut in cuts.as_py():
                for name in ("anchor", "frag", "first", "copies"):
                    rows[name].append(cut[name])
                rows["content"].append(kind.content(symbols, cut["start"], cut["start"] + cut["windows"] + kind.length - 1))
        return rows

    joined = documents.join(wanted, ["uid", "doc"]).select("text", "cuts")
    return map_batches(joined, run, "anchor long, frag long, first long, copies long, content binary")


def _by_fingerprint(crowded: DataFrame, kind: Passages) -> DataFrame:
    """Window numbers that count, for fragments of crowded anchors."""

    def run(batch: pa.RecordBatch) -> dict:
        rows = {"anchor": [], "frag": [], "first": [], "copies": [], "number": [], "window": []}
        for row in batch.to_pylist():
            symbols = row["content"].split() if kind.words else row["content"]
            for number in range(len(symbols) - kind.length + 1):
                for name in ("anchor", "frag", "first", "copies"):
                    rows[name].append(row[name])
                rows["number"].append(number)
                rows["window"].append(xxh3_128_digest(kind.content(symbols, number, number + kind.length)))
        return rows

    windows = stored(map_batches(crowded, run, "anchor long, frag long, first long, copies long, number int, window binary"),
                     "windows")
    seen = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.sum("copies").alias("places"))
    counts = F.col("earliest") < F.col("first") if kind.earlier_only else F.col("places") > 1
    return (windows.join(seen, "window").where(counts)
            .groupBy("anchor", "frag").agg(F.collect_list("number").alias("numbers")))


def repeated_spans(documents: DataFrame, kind: Passages, crowded: int) -> DataFrame:
    """Rows (uid, doc, spans) with the symbol ranges [start, stop) covered by windows that count.

    ``documents`` has (uid, doc, text): a hash that tells rows of one id apart, the id that orders
    documents, and UTF-8 bytes.
    Anchors with more than ``crowded`` distinct fragments are compared by window fingerprints.
    """
    found = stored(fragments(documents, kind), "fragments")
    # The right sides below are read from files, so that Spark can split a common anchor's rows on the left.
    anchors = stored(found.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min("doc").alias("least"), F.min("frag").alias("low"),
        F.max("frag").alias("high")).where("places > 1"), "anchors")
    shared = stored(found.join(anchors, "anchor").drop("places"), "shared-fragments")
    whole = F.col("doc") > F.col("least") if kind.earlier_only else F.lit(True)
    span = F.struct(F.col("start"), (F.col("start") + F.col("windows") + kind.length - 1).alias("stop"))
    alike = shared.where("low = high").where(whole).select("uid", "doc", span.alias("span"))

    unlike = shared.where("low <> high").drop("least", "low", "high")
    one_each = stored(_distinct_fragments(unlike, documents, kind), "distinct-fragments")
    full = one_each.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor")
    schema = "anchor long, frag long, numbers array<int>"
    compared = (one_each.join(full, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "first")
                .mapInPandas(lambda batches: kind.compare(batches, kind.length), schema))
    numbers = compared.unionByName(_by_fingerprint(one_each.join(full, "anchor", "left_semi"), kind))
    known = stored(one_each.select("anchor", "frag", "first", "copies").join(numbers, ["anchor", "frag"], "left"), "known")
    every = F.col("doc") > F.col("first") if kind.earlier_only else F.col("copies") > 1
    parts = F.transform("numbers", lambda n: F.struct((F.col("start") + n).alias("start"),
                                                      (F.col("start") + n + kind.length).alias("stop")))
    edges = unlike.join(known, ["anchor", "frag"]).select(
        "uid", "doc", F.explode(F.when(every, F.array(span)).otherwise(parts)).alias("span"))
    return alike.union(edges).groupBy("uid", "doc").agg(F.collect_list("span").alias("spans"))


def with_spans(documents: DataFrame, kind: Passages, id_col: str, text_col: str, crowded: int) -> DataFrame:
    """Rows (id, text: binary, others, spans) of all documents; ``spans`` is NULL where nothing repeats.

    ``others`` is a struct of the remaining columns.

    NULL texts are empty. Rows without an id come after all others.
    """
    others = [F.col(c) for c in documents.columns if c not in (id_col, text_col)] or [F.lit(None).cast("int").alias("none")]
    rows = documents.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"), F.struct(*others).alias("others"))
    keyed = rows.select(F.xxhash64("id", "text").alias("uid"), F.coalesce("id", F.lit(LAST)).alias("doc"), "id", "text", "others")
    spans = repeated_spans(keyed.select("uid", "doc", "text"), kind, crowded)
    return keyed.join(spans, ["uid", "doc"], "left").select("id", "text", "others", "spans")


def covered(size: int, spans: list[dict] | None) -> np.ndarray:
    """Mask of the symbols inside any span."""
    steps = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(steps, [s["start"] for s in spans], 1)
        np.add.at(steps, [s["stop"] for s in spans], -1)
    return np.cumsum(steps[:-1]) > 0
