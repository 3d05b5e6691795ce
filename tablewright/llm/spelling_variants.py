"""Groups spelling variants of a corpus's words under their most frequent form.

Letters are hashed to a few symbols. Each word's reduced spelling gets its full neighbourhood of one
edit, which stays small because the alphabet is small, and is joined to the reduced vocabulary. The
few pairs that meet are checked on the original words. Nothing depends on the alphabet of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored
from tablewright.session import ship_package

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 5
#: Longer words meet by their halves instead: their neighbourhoods would hold more text than they are worth.
LONGEST_REDUCED = 40
ROWS_PER_BATCH = 50_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def reduced(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Symbols 1 to ``symbols`` for code points."""
    return (codes.astype(np.uint64) * np.uint64(2654435761) % np.uint64(1 << 32) >> np.uint64(16)) % np.uint64(symbols) + np.uint64(1)


def spelling_key(word: str, symbols: int = SYMBOLS) -> int:
    """Key of a word's reduced spelling: its symbols as digits of a number modulo 2^64."""
    digits = reduced(np.array(list(map(ord, word)), np.uint32), symbols)
    return int(np.sum(digits * _powers(len(digits)), dtype=np.uint64).astype(np.int64))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def neighbour_keys(word: str, symbols: int = SYMBOLS) -> np.ndarray:
    """Keys of the reduced spelling and of all that one deleted, replaced or inserted symbol makes of it."""
    digits = reduced(np.array(list(map(ord, word)), np.uint32), symbols)
    n, powers = len(digits), _powers(len(digits) + 1)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digits * powers[:n], dtype=np.uint64)])
    total, every = before[n], np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:n] + (total - before[1:]) * INVERSE
    replaced = total + (every - digits) * powers[:n]
    inserted = before + every * powers + (total - before) * BASE
    return np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel(), total[None]]).astype(np.int64))


def _unbroadcast(table: DataFrame) -> DataFrame:
    """Have joins with ``table`` merge sorted rows: vocabularies and what is made of them are far larger than their files."""
    return table.hint("merge")


def _neighbourhoods(words: DataFrame, symbols: int) -> DataFrame:
    """Rows (key, word), one per key in the neighbourhood of each word."""
    ship_package(words.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(names: list[str], keys: list[np.ndarray]) -> pa.RecordBatch:
            places = np.repeat(np.arange(len(names)), list(map(len, keys)))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(names, pa.string()).take(pa.array(places))], ["key", "word"])

        for batch in batches:
            names, keys, held = [], [], 0
            for word in batch["word"].to_pylist():
                names.append(word)
                keys.append(neighbour_keys(word, symbols))
                held += len(keys[-1])
                if held >= ROWS_PER_BATCH:
                    yield rows(names, keys)
                    names, keys, held = [], [], 0
            if names:
                yield rows(names, keys)

    return words.select("word").mapInArrow(run, "key long, word string")


def _halves(words: DataFrame) -> DataFrame:
    """Rows (key, word, n) for the first and last half of each word, as long as half the shorter word of a pair.

    One edit leaves one of these halves as it is; a word may be the shorter one or longer by one.
    """
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    return words.select("word", "n", shorter).select(
        F.explode(F.array(F.xxhash64(F.lit("first"), "shorter", F.expr("left(word, shorter div 2)")),
                          F.xxhash64(F.lit("last"), "shorter", F.expr("right(word, shorter div 2)")))).alias("key"), "word", "n")


def _differ_by_one(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts differ by exactly one edit, in time proportional to their lengths."""
    def check(a: str, b: str) -> bool:
        same = len(os.path.commonprefix([a, b]))
        a, b = sorted((a[same:], b[same:]), key=len)
        return bool(b) and b[1:] == (a if len(a) < len(b) else a[1:])

    return pd.Series([check(a, b) for a, b in zip(left, right)], dtype=bool)


def near_words(words: DataFrame, symbols: int = SYMBOLS, longest: int = LONGEST_REDUCED) -> DataFrame:
    """All ordered pairs (word, near, n) of words that differ by exactly one inserted, deleted or replaced code point.

    ``words`` holds distinct words with a number ``n``; in the result n belongs to ``near``.
    """
    one_edit = F.levenshtein("word", "near", 1) == 1
    shorter = F.least(F.length("word"), F.length("near"))
    short, long = words.where(F.length("word") <= longest + 1), words.where(F.length("word") > longest)
    keyed = map_batches(short.select("word", "n"), lambda batch: {
        "key": [spelling_key(w, symbols) for w in batch["word"].to_pylist()], "near": batch["word"], "n": batch["n"]},
        "key long, near string, n long")
    reduced_pairs = _neighbourhoods(short, symbols).join(_unbroadcast(keyed), "key").where((shorter <= longest) & one_edit)
    halves = _halves(long)
    long_pairs = halves.drop("n").join(_unbroadcast(halves.withColumnRenamed("word", "near")), "key").where(shorter > longest).where(F.pandas_udf(_differ_by_one, "boolean")("word", "near"))
    return reduced_pairs.select("word", "near", "n").union(long_pairs.select("word", "near", "n").distinct())


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) links to the end: (word, root). Each pass doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(_unbroadcast(onward), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return links.select("word", "root")


def group_variants(words: DataFrame, symbols: int = SYMBOLS, longest: int = LONGEST_REDUCED) -> DataFrame:
    """Give every word its form and root: word, form, root, n, n_near, form_n.

    ``words`` holds distinct words and ``n``, how often each occurs. The form is the most frequent word one edit
    away (ties: the first by code point) if it is at least twice as frequent, else NULL; n_near counts all words
    one edit away. The root is the end of the chain of forms, for a word without form the word itself. NULL
    words are ignored, as are other columns; an empty table gives no rows.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words, symbols, longest).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    chosen = -F.col("best.less") >= 2 * F.col("n")
    found = stored(words.join(_unbroadcast(best), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")), "variants")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(_unbroadcast(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(documents: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) with ``n``, their occurrences in all whole texts."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
