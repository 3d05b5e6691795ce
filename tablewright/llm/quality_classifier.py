"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features are the words and word pairs of a text and of its shape, in which runs of letters,
capitals and digits stand as one sign each ("Word###" reads "Aa#"). They are hashed into a
fixed number of slots, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablewright.llm.batches import map_batches, utf8
from tablewright.session import ship_package

SLOTS = 1 << 20
#: About how many labelled documents the model is fitted on.
SAMPLE = 15_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 1.0
SHAPE = bytes(0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b
              for b in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


class ShapeHashes(dict):
    """Hash of a word's shape with runs shortened; kept, since texts have few shapes."""

    def __missing__(self, shape: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[shape] = value = xxh3_64_intdigest(RUN.sub(rb"\1", shape), 1)
        return value


SHAPES = ShapeHashes()


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: square roots of counts, scaled to length 1; slot 0 is the constant."""
    words = text.split()
    n = len(words)
    if not n:
        return np.zeros(1, np.int64), np.ones(1)
    surface = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
    shape = np.fromiter(map(SHAPES.__getitem__, text.translate(SHAPE).split()), np.uint64, n)
    grams = [surface, shape]
    for single, odd in ((surface, 0x9E3779B97F4A7C15), (shape, 0xD6E8FEB86659FD93)):
        pair = single[:-1] * np.uint64(odd) + single[1:]
        grams.append(pair ^ pair >> np.uint64(32))
    slots, counts = np.unique(np.concatenate(grams) % np.uint64(SLOTS - 1), return_counts=True)
    values = np.sqrt(counts)
    return np.r_[0, slots.astype(np.int64) + 1], np.r_[1.0, values / np.sqrt(values @ values)]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights per slot after FTRL-proximal passes over (slots, values, label)."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - L1, 0) * -np.sign(z[at])
        return pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2 * 1e-3)

    for _ in range(epochs):
        for slots, values, label in examples:
            w = weights(slots)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squared = gradient * gradient
            z[slots] += gradient - (np.sqrt(n[slots] + squared) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += squared
    return weights(slice(None)).astype(np.float32)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", id_col: str = "doc_id",
        sample: int = SAMPLE) -> np.ndarray:
    """Fit the model on about ``sample`` rows with label 0 or 1, chosen and ordered by a hash of the id.

    One task reads the sample; the result has a fixed size. Rows with other labels are left out.
    Without any labelled row, nothing is known to be bad and every document scores 1.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isin(0, 1))
    draw = F.xxhash64(F.lit("sample"), F.col(id_col)) / float(1 << 64) + 0.5
    share = sample / max(sample, rows.count())
    chosen = (rows.select(draw.alias("draw"), F.col(label_col).cast("int").alias("label"), utf8(text_col).alias("text"))
              .where(F.col("draw") <= share).repartition(1).sortWithinPartitions("draw", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(slots.astype(np.int32), values.astype(np.float32), label)
                    for batch in batches for text, label in zip(batch["text"], batch["label"].to_pylist())
                    for slots, values in [features(text.as_py())]]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).tobytes()], pa.binary())], ["weights"])

    fitted = chosen.mapInArrow(run, "weights binary").first()
    if fitted is None:
        return np.r_[np.float32(30), np.zeros(SLOTS - 1, np.float32)]
    return np.frombuffer(fitted[0], np.float32)


def classify(documents: DataFrame, weights: np.ndarray, threshold: float = 0.7, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: id, score (0 to 1, higher is better) and predicted (1 from ``threshold``).

    The whole text is scored. NULL and empty texts get the score of the model's constant. Repeated
    rows are scored one by one; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batch: pa.RecordBatch) -> dict:
        model, margins = shared.value, np.empty(batch.num_rows)
        for i, text in enumerate(batch["text"]):
            slots, values = features(text.as_py())
            margins[i] = model[slots] @ values
        return {"id": batch["id"], "score": 1 / (1 + np.exp(-np.clip(margins, -30, 30)))}

    rows = documents.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    return map_batches(rows, run, "id long, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_from_labels(documents: DataFrame, labels: DataFrame, label_col: str = "quality") -> np.ndarray:
    """Fit on the labelled documents that are not held out; ids with contradicting labels are left out."""
    one = labels.where(~held_out()).groupBy("doc_id").agg(F.min(label_col).alias("label"), F.max(label_col).alias("high"))
    agreed = one.where("label = high").select("doc_id", "label")
    return fit(documents.select("doc_id", "text").join(agreed, "doc_id"))
