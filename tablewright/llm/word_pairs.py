"""Modified Kneser-Ney model of word pairs, per language, spread over all tasks.

The pairs of a corpus grow with it, so no task and no driver holds them all. Documents become
blocks of word numbers; each block sends its distinct pairs, packed, to the shards that add them
up, and gets their totals back. Only sums per word are shared: the vocabulary is the most
frequent words, and any other word stands as its shape (how it begins and ends).
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored
from tablewright.session import ship_package

#: Frequent words with a number of their own; shapes follow, and the start of a text is the last number.
VOCABULARY, START, NUMBERS = 65_000, 65_535, 65_536
#: Words whose pairs one shard adds up, on average.
SHARD = 1 << 22
SUMS = ("total", "once", "twice", "thrice", "four_times", "followers", "precursors")


class WordNumbers(dict):
    """Number of each frequent word, as UTF-8 bytes; other words get the number of their shape."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        first, last = text[0], text[-1]
        begins = 0 if first.islower() else 1 if first.isupper() else 2 if first.isdigit() else 3
        ends = 0 if last.isalnum() else 1 if last in ".!?" else 2 if last in ",;:" else 3
        return VOCABULARY + 4 * begins + ends


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of numbers, the first byte of each before all second ones."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def discounts(n: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give up, from how many n-grams occur once to four times."""
    y = n[0] / max(1, n[0] + 2 * n[1])
    return np.array([0.0] + [min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 * k for k in (1, 2, 3)])


class PairModel:
    """Probability of a word after another, from the pair's count and the sums of both words."""

    def __init__(self, sums: pd.DataFrame):
        """``sums``: a row per (language << 16 | word number), with the columns of ``SUMS``."""
        sums = sums.sort_values("word")
        self.words = sums["word"].to_numpy(np.int64)
        self.total, *counts, followers, before = (sums[c].to_numpy(np.int64) for c in SUMS)
        self.freed, self.alone = np.zeros(len(sums)), np.zeros(len(sums))
        self.discounts = np.zeros((len(sums), 4))
        language = self.words >> 16
        for at in np.split(np.arange(len(sums)), np.flatnonzero(np.diff(language)) + 1):
            d = discounts([int(c[at].sum()) for c in counts])
            self.discounts[at] = d
            once, twice = counts[0][at], counts[1][at]
            self.freed[at] = d[1] * once + d[2] * twice + d[3] * (followers[at] - once - twice)
            b = before[at]
            taken = discounts([np.count_nonzero(b == k) for k in range(1, 5)])[np.minimum(b, 3)]
            self.alone[at] = (b - taken + taken.sum() / NUMBERS) / max(1, b.sum())

    def log_probability(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithm for pairs (language << 32 | word << 16 | next word) of the given counts."""
        first = np.searchsorted(self.words, pairs >> 16)
        second = np.searchsorted(self.words, pairs >> 32 << 16 | pairs & 0xFFFF)
        taken = self.discounts[first, np.minimum(counts, 3)]
        return np.log((counts - taken + self.freed[first] * self.alone[second]) / self.total[first])


def frequent_words(texts: DataFrame) -> WordNumbers:
    """The most frequent words of (text: binary). A word that a batch holds only once is not counted there."""

    def run(batch: pa.RecordBatch) -> dict:
        found = Counter()
        for text in batch["text"]:
            found.update(text.as_py().split())
        often = {word: n for word, n in found.items() if n > 1}
        return {"word": list(often), "n": list(often.values())}

    counted = map_batches(texts, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").collect()
    return WordNumbers((bytes(r.word), i) for i, r in enumerate(top))


def blocks_of(texts: DataFrame) -> DataFrame:
    """Rows (block, n, words, docs, sizes, langs, prints): a batch of (lang_id, print, text) as word numbers."""
    numbers = texts.sparkSession.sparkContext.broadcast(frequent_words(texts))

    def run(batch: pa.RecordBatch) -> dict:
        number, words = numbers.value.__getitem__, []
        for text in batch["text"]:
            split = text.as_py().split()
            words.append(np.fromiter(map(number, split), np.uint16, len(split)))
        sizes = np.array([len(w) for w in words], np.int32)
        joined = np.concatenate(words)
        return {"n": [len(joined)], "words": [packed(joined)], "docs": [len(sizes)], "sizes": [packed(sizes)],
                "langs": [packed(batch["lang_id"].to_numpy())], "prints": [packed(batch["print"].to_numpy())]}

    blocks = map_batches(texts.select("lang_id", "print", "text"), run,
                         "n long, words binary, docs int, sizes binary, langs binary, prints binary")
    return stored(blocks.where("n > 0").withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def pairs_of(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a block in text order, as one number, and the size of each document."""
    words = unpacked(block["words"], block["n"], np.uint16).astype(np.int64)
    sizes = unpacked(block["sizes"], block["docs"], np.int32)
    langs = unpacked(block["langs"], block["docs"], np.int32).astype(np.int64)
    before = np.r_[START, words[:-1]]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    return np.repeat(langs, sizes) << 32 | before << 16 | words, sizes


def shards_of(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % shards


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of a shard's pairs for each block that sent them, and the shard's sums per word."""
    pairs = np.concatenate([np.cumsum(unpacked(k, n, np.int64)) for k, n in zip(rows["pairs"], rows["n"])])
    counts = np.concatenate([unpacked(c, n, np.uint32) for c, n in zip(rows["counts"], rows["n"])])
    pairs, place = np.unique(pairs, return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)
    ends = np.cumsum(rows["n"].to_numpy())
    answers = [(block, totals[p]) for block, p in zip(rows["block"], np.split(place, ends[:-1]))]
    first, starts = np.unique(pairs >> 16, return_index=True)
    sums = [totals, *(totals == k for k in range(1, 5)), np.ones(len(totals), np.int64)]
    sums = [np.add.reduceat(s.astype(np.int64), starts) for s in sums]
    second, precursors = np.unique(pairs >> 32 << 16 | pairs & 0xFFFF, return_counts=True)
    none = np.zeros(len(second), np.int64)
    shard = rows["shard"].iloc[0]
    return pd.DataFrame([(block, shard, packed(t), *[[]] * (1 + len(SUMS))) for block, t in answers]
                        + [(-1, shard, b"", first, *sums, np.zeros(len(first), np.int64)), (-1, shard, b"", second, *[none] * 6, precursors)],
                        columns=["block", "shard", "totals", "word", *SUMS])


def word_entropies(texts: DataFrame) -> DataFrame:
    """Rows (lang_id, print, word_entropy) of different texts (lang_id: int, print: long, text: binary).

    The entropy is the mean negative logarithm of each word's probability after the word before
    it, in a model of all texts with the same ``lang_id``. Texts without words are left out.
    """
    spark = texts.sparkSession
    ship_package(spark)
    blocks = blocks_of(texts)
    shards = 1 + (blocks.agg(F.sum("n")).first()[0] or 0) // SHARD

    def send(batch: pa.RecordBatch) -> dict:
        out = {"block": [], "shard": [], "n": [], "pairs": [], "counts": []}
        for i in range(batch.num_rows):
            block = {name: batch[name][i].as_py() for name in batch.schema.names}
            pairs, counts = np.unique(pairs_of(block)[0], return_counts=True)
            to = shards_of(pairs, shards)
            order = np.argsort(to, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                row = (block["block"], to[at[0]], len(at), packed(np.diff(pairs[at], prepend=0)), packed(counts[at].astype(np.uint32)))
                for column, value in zip(out.values(), row):
                    column.append(value)
        return out

    sent = map_batches(blocks, send, "block long, shard int, n int, pairs binary, counts binary")
    sums = ", ".join(f"{name} array<long>" for name in ("word", *SUMS))
    added = stored(sent.repartition(shards, "shard").groupBy("shard").applyInPandas(
        add_up, f"block long, shard int, totals binary, {sums}"), "word-pairs")
    words = added.where("block < 0").select(F.inline(F.arrays_zip("word", *SUMS))).groupBy("word").agg(
        *[F.sum(name).alias(name) for name in SUMS]).toPandas()
    model = spark.sparkContext.broadcast(PairModel(words))

    def score(batch: pa.RecordBatch) -> dict:
        langs, prints, entropies = [], [], []
        for i in range(batch.num_rows):
            block = {name: batch[name][i].as_py() for name in batch.schema.names}
            every, sizes = pairs_of(block)
            pairs, place = np.unique(every, return_inverse=True)
            to, totals = shards_of(pairs, shards), np.zeros(len(pairs), np.int64)
            order = np.argsort(to, kind="stable")
            answers = {a["shard"]: a["totals"] for a in block["answers"]}
            for at in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                totals[at] = unpacked(answers[to[at[0]]], len(at), np.int64)
            surprise = -model.value.log_probability(pairs, totals)[place]
            full = sizes > 0
            entropies.append(np.add.reduceat(surprise, (np.cumsum(sizes) - sizes)[full]) / sizes[full])
            langs.append(unpacked(block["langs"], block["docs"], np.int32)[full])
            prints.append(unpacked(block["prints"], block["docs"], np.int64)[full])
        return {"lang_id": np.concatenate(langs), "print": np.concatenate(prints), "word_entropy": np.concatenate(entropies)}

    answers = added.where("block >= 0").groupBy("block").agg(F.collect_list(F.struct("shard", "totals")).alias("answers"))
    return map_batches(blocks.join(answers, "block"), score, "lang_id int, print long, word_entropy double")
