"""Token counts of whole documents by a two-tier table of pre-token lengths.

Byte-level BPE splits a text into pre-tokens and encodes each on its own, so a document's
count is the sum over its pre-tokens. The lengths of frequent pre-tokens are broadcast; the
others are encoded where they occur and kept in the worker's cache. No pre-token is shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.batches import map_batches

#: The split of byte-level BPE tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FREQUENT = 50_000
CACHED = 500_000
#: Longer pre-tokens are encoded each time, which bounds the cache in bytes.
CACHED_CHARS = 64


class PreTokenLengths(dict):
    """Token count by pre-token; unknown ones are encoded and cached up to ``CACHED`` entries."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


def special_split(definition: str) -> regex.Pattern | None:
    """Pattern of the tokenizer's special strings, each of which is one token in a text."""
    added = [t["content"] for t in json.loads(definition)["added_tokens"]]
    return regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None


def count_tokens(text: str, lengths: PreTokenLengths, special: regex.Pattern | None) -> int:
    """Tokens of one text, special strings included."""
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(lengths.__getitem__, PRE_TOKEN.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def _worker_lengths(definition: str, frequent: tuple[tuple[str, int], ...]) -> PreTokenLengths:
    return PreTokenLengths(definition, dict(frequent))


def check_supported(definition: str) -> None:
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
            or not split.get("use_regex", True):
        raise ValueError("token_counts needs a byte-level BPE tokenizer without normaliser and prefix space")


def frequent_pre_tokens(documents: DataFrame, text_col: str, size: int = FREQUENT) -> list[str]:
    """At most ``size`` short pre-tokens that are the most frequent ones of all documents.

    Each batch of documents counts its own and names only those that make up more than one in
    ``size`` of them, so short lists are merged instead of pre-tokens. The result only decides
    what is looked up first, never a count.
    """
    def run(batch: pa.RecordBatch) -> dict:
        counts = Counter()
        for text in batch["text"]:
            counts.update(PRE_TOKEN.findall(text.as_py() or ""))
        least = max(1, counts.total() / size)
        common = [(p, n) for p, n in counts.items() if n > least and len(p) <= CACHED_CHARS]
        return {"piece": [p for p, _ in common], "n": [n for _, n in common]}

    pieces = map_batches(documents.select(F.col(text_col).alias("text")), run, "piece string, n long")
    top = pieces.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r["piece"] for r in top.collect()]


def token_counts(documents: DataFrame, definition: str, limit: int = 1024, id_col: str | Column = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Counts equal those of the
    ``tokenizers`` library without added special tokens; special strings inside a text count as
    one token each, as by its default. NULL and empty texts have no tokens. Rows that repeat an
    id are counted one by one; other columns are ignored.
    """
    check_supported(definition)
    special = special_split(definition)
    lengths = PreTokenLengths(definition, {})
    frequent = tuple((p, lengths[p]) for p in frequent_pre_tokens(documents, text_col))
    shared = documents.sparkSession.sparkContext.broadcast((definition, frequent))

    def run(batch: pa.RecordBatch) -> dict:
        table = _worker_lengths(*shared.value)
        return {"id": batch["id"], "n_bytes": batch["n_bytes"],
                "n_tokens": [count_tokens(t.as_py() or "", table, special) for t in batch["text"]]}

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_batches(rows, run, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
