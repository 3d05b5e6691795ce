"""Quality rules with n-gram perplexity bands per language.

Two modified Kneser-Ney models are counted by Spark over all documents. That of word pairs tells
whether words follow each other as they do elsewhere; it grows with the corpus and stays spread
over the tasks. That of characters tells whether words are spelled as elsewhere. Characters fall
into 64 classes, so with order 4 it has at most 2^24 n-grams whatever the corpus; it is kept as
sorted arrays of packed n-grams and broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored, utf8
from tablewright.llm.word_pairs import discounts, word_entropies

ORDER, BITS = 4, 6
SPACES = b" \t\n\x0b\x0c\r"
PUNCTUATION = b".,;:!?'\"()-|#$%&"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
#: Width of the band on either side of the middle half of a language's documents, in quartile distances.
BAND = 2.5


def _class_of(byte: int) -> int:
    """Class of a UTF-8 byte: letters, a space, a digit, capitals, punctuation, the rest."""
    if 0x61 <= byte <= 0x7A:
        return byte - 0x61
    if byte in PUNCTUATION:
        return 30 + PUNCTUATION.index(byte)
    if byte >= 0x80:
        return 46 + byte % 16
    return 26 if byte in SPACES else 27 if 0x30 <= byte <= 0x39 else 28 if 0x41 <= byte <= 0x5A else 29


CLASSES = np.array([_class_of(b) for b in range(256)], np.uint32)


def packed_ngrams(text: bytes) -> np.ndarray:
    """Every n-gram of a text, its start padded with spaces, as one number.

    A run of one sign other than a letter counts once, since the rest of it would be no surprise.
    """
    symbols = np.frombuffer(text, np.uint8)
    classes = CLASSES[symbols]
    letter = (classes < 26) | (symbols >= 0x80)
    classes = classes[letter | np.r_[True, symbols[1:] != symbols[:-1]][:len(symbols)]]
    n = len(classes)
    classes = np.r_[np.full(ORDER - 1, 26, np.uint32), classes]
    packed = np.zeros(n, np.uint32)
    for i in range(ORDER):
        packed = packed << np.uint32(BITS) | classes[i:i + n]
    return packed


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities from counts of the highest order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        tables = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different symbols before them
            tables.append(np.unique(tables[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
        self.orders = []
        lower = None
        for keys, counts in reversed(tables):
            taken = discounts([np.count_nonzero(counts == k) for k in range(1, 5)])[np.minimum(counts, 3)]
            contexts, starts = np.unique(keys >> BITS, return_index=True)
            total, freed = np.add.reduceat(counts, starts), np.add.reduceat(taken, starts)
            at = np.searchsorted(contexts, keys >> BITS)
            below = np.full(len(keys), 1 / (1 << BITS)) if lower is None else lower(keys)
            probability = (counts - taken + freed[at] * below) / total[at]
            self.orders.append((keys, np.log(probability), contexts, np.log(np.maximum(freed, 1e-9) / total)))
            depth = len(self.orders)
            lower = lambda keys, depth=depth: np.exp(self.log_probability(keys, depth))

    def log_probability(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural logarithm of each n-gram's last symbol given those before it."""
        if not order:
            return np.full(len(ngrams), -BITS * np.log(2))
        keys, known, contexts, backoff = self.orders[order - 1]
        ngrams = ngrams & ((1 << BITS * order) - 1)
        at = np.minimum(np.searchsorted(keys, ngrams), len(keys) - 1)
        found = keys[at] == ngrams
        result = known[at]
        if not found.all():
            rest = ngrams[~found]
            context = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            weight = np.where(contexts[context] == rest >> BITS, backoff[context], 0.0)
            result[~found] = weight + self.log_probability(rest, order - 1)
        return result


def count_ngrams(documents: DataFrame) -> DataFrame:
    """Rows (lang, ngram, n) over all texts of (lang, text: binary), summed within each batch first."""

    def run(batch: pa.RecordBatch) -> dict:
        langs, ngrams, counts = [], [], []
        names = np.array(batch["lang"].to_pylist(), object)
        for lang in dict.fromkeys(names):
            held, size, parts = [], 0, []
            for i in np.flatnonzero(names == lang).tolist():
                held.append(packed_ngrams(batch["text"][i].as_py()))
                size += len(held[-1])
                if size > 4_000_000:
                    parts.append(np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
            parts.append(np.unique(np.concatenate([*held, np.empty(0, np.uint32)]), return_counts=True))
            for keys, n in parts:
                langs += [lang] * len(keys)
                ngrams.append(keys)
                counts.append(n)
        return {"lang": langs, "ngram": np.concatenate(ngrams).astype(np.int32), "n": np.concatenate(counts)}

    counted = map_batches(documents, run, "lang string, ngram int, n long")
    return counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def fit_models(documents: DataFrame) -> dict[str, KneserNey]:
    """A model per language of (lang, text: binary)."""
    table = count_ngrams(documents).orderBy("lang", "ngram").toPandas()
    return {lang: KneserNey(rows["ngram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64))
            for lang, rows in table.groupby("lang")}


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a UTF-8 text."""
    words = text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    repeated = 0
    if n > 3:
        h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + h[2:]
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice = np.r_[count[place] > 1, False, False]
        repeated = int(np.count_nonzero(twice | np.r_[False, twice[:-1]] | np.r_[False, False, twice[:-2]]))
    return (n, len(text.translate(None, SPACES + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def different_texts(rows: DataFrame) -> DataFrame:
    """One row per (lang_id, print) of rows with these columns; only texts that have copies are exchanged."""
    keys = ["lang_id", "print"]
    copied = stored(rows.groupBy(keys).count().where("count > 1").select(keys), "copied-prints")
    one_each = stored(rows.join(copied, keys, "left_semi").dropDuplicates(keys), "copied-texts")
    return rows.join(copied, keys, "left_anti").select(rows.columns).union(one_each.select(rows.columns))


def judge_quality(documents: DataFrame, band: float = BAND, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """One row per document: id, the rule counts, base_failed, kept and both perplexities.

    A document fails the base rules with fewer than 50 words or if over half of its words lie in
    repeated three-word windows. Others are kept if the perplexities of their characters and words
    lie in their language's bands: the quartiles of the log-perplexities of texts that pass the
    base rules, widened by ``band`` quartile distances. The band of words has no lower end, since
    passages shared with other texts lower a good text's perplexity; for the same reason its width
    comes from the upper half. Copies of a text count once in the language models and the
    quartiles, so that a text with many copies does not set the measure for all others. NULL texts
    are empty and fail; rows without a language form one of their own; repeated rows are judged
    alike; further columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"),
                            utf8(text_col).alias("text")).withColumns({"print": F.xxhash64("text"), "lang_id": F.hash("lang")})
    texts = different_texts(rows.select("lang", "lang_id", "print", "text"))
    shared = documents.sparkSession.sparkContext.broadcast(fit_models(texts.select("lang", "text")))

    def run(batch: pa.RecordBatch) -> dict:
        models, columns = shared.value, []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            score = -models[lang].log_probability(packed_ngrams(text).astype(np.int64)).mean() if text else None
            columns.append((*rule_counts(text), score))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "entropy")
        return {c: batch[c] for c in ("id", "lang", "lang_id", "print")} | dict(zip(names, map(list, zip(*columns))))

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    judged = stored(map_batches(rows, run, f"id long, lang string, lang_id int, print long, {counts}, entropy double").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")), "rule-counts")
    judged = stored(judged.join(word_entropies(texts), ["lang_id", "print"], "left"), "perplexities")
    measures = ["entropy", "word_entropy"]
    passed = judged.where("NOT base_failed").groupBy("lang", "print").agg(*[F.first(m).alias(m) for m in measures])
    quartiles = passed.groupBy("lang").agg(*[F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(f"{m}_q") for m in measures])
    (low, _, high), (_, middle, upper) = [[F.col(f"{m}_q")[i] for i in range(3)] for m in measures]
    inside = F.col("entropy").between(low - band * (high - low), high + band * (high - low)) & (
        F.col("word_entropy") <= upper + 2 * band * (upper - middle))

    # One row per language, whose models every task holds anyway.
    return judged.join(F.broadcast(quartiles), "lang", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(~F.col("base_failed") & inside, F.lit(False)).alias("kept"),
        F.exp("entropy").alias("perplexity"), F.exp("word_entropy").alias("word_perplexity"), "lang")
