"""Find benchmark passages in training text through a positional inverted index.

The index stores, per document, the positions of every term that occurs in the benchmark.
A passage is looked up from its rarest term: that term's positions, less its offset in the
passage, are candidate starts, and each further term keeps the candidates that its own
offset-adjusted positions contain. Documents without a passage's rarest term are never
touched for it. The index is written once, spread over all tasks, and its lists stay with
their document, so no posting list of a frequent term is ever gathered in one place.

Passages and term frequencies are tables too. Tasks hold a bounded number of passages at a
time; a larger benchmark takes several passes over the index.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import map_batches, stored, utf8

WINDOW = 10
#: Passages, counted once for each item that has them, that a task holds at a time (about 1 KB each).
PASSAGES_AT_ONCE = 200_000
#: Bits of the filter of benchmark terms. More terms only let more needless postings into the index.
FILTER_BITS = 1 << 27
#: Lower-cased ASCII letters, digits and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters (lower-cased), digits and other characters."""
    return text.lower().translate(WORD_BYTES).split()


class TermNumbers(dict):
    """64-bit numbers of terms by word, worked out when first asked for; None for those not in ``bits``."""

    def __init__(self, bits: np.ndarray | None = None):
        super().__init__()
        self.bits = bits

    def __missing__(self, word: bytes) -> int | None:
        number = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        place = number % FILTER_BITS
        self[word] = number if self.bits is None or int(self.bits[place >> 5]) >> (place & 31) & 1 else None
        return self[word]


def list_passages(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct passages (phrase: term numbers, items): ``window`` consecutive words, or a whole shorter item."""
    def run(batch: pa.RecordBatch) -> dict:
        numbers, phrases, items = TermNumbers(), [], []
        for item, text in zip(batch["id"].to_pylist(), batch["text"]):
            terms = [numbers[word] for word in terms_of(text.as_py())]
            for i in range(max(1, len(terms) - window + 1) if terms else 0):
                phrases.append(terms[i:i + window])
                items.append(item)
        return {"phrase": phrases, "item": items}

    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), utf8(text_col).alias("text"))
    return map_batches(rows, run, "phrase array<long>, item string").groupBy("phrase").agg(F.collect_set("item").alias("items"))


def term_filter(passages: DataFrame) -> np.ndarray:
    """Bits of the terms of all passages, 32 to a number; its size does not depend on the benchmark."""
    place = F.pmod("term", F.lit(FILTER_BITS))
    found = passages.select(F.explode("phrase").alias("term")).select(place.alias("place")).groupBy(
        F.shiftright("place", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 31 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 5, np.uint32)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def build_index(documents: DataFrame, bits: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional index of the terms in ``bits``: row (a key), id, n_words and postings per document.

    ``terms`` lists the document's terms and ``positions`` the word positions of each, both in
    the order in which terms first occur.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batch: pa.RecordBatch) -> dict:
        n_words, found, places = [], [], []
        numbers = TermNumbers(shared.value)
        for text in batch["text"]:
            words = terms_of(text.as_py())
            postings = defaultdict(list)
            for place, term in enumerate(map(numbers.__getitem__, words)):
                if term is not None:
                    postings[term].append(place)
            n_words.append(len(words))
            found.append(list(postings))
            places.append(list(postings.values()))
        return {"row": batch["row"], "id": batch["id"], "n_words": n_words, "terms": found, "positions": places}

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                            utf8(text_col).alias("text"))
    return map_batches(rows, run, "row long, id long, n_words long, terms array<long>, positions array<array<int>>")


def rank_terms(passages: DataFrame, index: DataFrame) -> DataFrame:
    """Passages all of whose terms are in the index: phrase (n, term, offset; rarest term first) and items."""
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    terms = passages.select("passage", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "term"))
    ranked = terms.join(frequency, "term").groupBy("passage", "length").agg(
        F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("ranked")).where("size(ranked) = length")
    return ranked.join(passages.select("passage", "items"), "passage").select("passage", "ranked", "items")


def phrase_starts(postings: dict[int, np.ndarray], phrase: list[tuple[int, int]], slack: int = 0) -> np.ndarray:
    """Starts at which every (offset, term) of ``phrase`` occurs, given rarest first.

    With ``slack``, a term may stand up to that many words from its place (proximity match).
    """
    offset, term = phrase[0]
    starts = postings[term] - offset
    for offset, term in phrase[1:]:
        if not len(starts):
            break
        places = postings[term] - offset
        at = np.searchsorted(places, starts - slack)
        ok = at < len(places)
        ok[ok] = places[at[ok]] <= starts[ok] + slack
        starts = starts[ok]
    return starts


def look_up(index: DataFrame, ranked: DataFrame, slack: int) -> DataFrame:
    """Documents (row) that have any of the ranked passages, with the places of their words and the items."""
    by_rarest = defaultdict(list)
    for phrase, items in ranked.select("ranked", "items").toLocalIterator():
        by_rarest[phrase[0]["term"]].append(([(p["offset"], p["term"]) for p in phrase], items))
    shared = index.sparkSession.sparkContext.broadcast(dict(by_rarest))

    def run(batch: pa.RecordBatch) -> dict:
        lookup = shared.value
        rows, places, item_ids = [], [], []
        for row, terms, positions, n_words in zip(batch["row"].to_pylist(), batch["terms"], batch["positions"],
                                                  batch["n_words"].to_pylist()):
            terms = terms.as_py()
            items, spans = set(), []
            if rare := [t for t in terms if t in lookup]:
                lists = positions.values
                postings = {t: lists[i].values.to_numpy() for i, t in enumerate(terms)}
                for term in rare:
                    for phrase, owners in lookup[term]:
                        if all(t in postings for _, t in phrase):
                            starts = phrase_starts(postings, phrase, slack)
                            if len(starts):
                                items.update(owners)
                                spans += [(s, s + len(phrase)) for s in starts.tolist()]
            if spans:
                hit = np.zeros(n_words, bool)
                for start, end in spans:
                    hit[max(0, start):min(end, n_words)] = True
                rows.append(row)
                places.append(np.flatnonzero(hit))
                item_ids.append(list(items))
        return {"row": rows, "places": places, "items": item_ids}

    return map_batches(index.select("row", "n_words", "terms", "positions"), run,
                       "row long, places array<int>, items array<string>")


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0,
                  id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit and item_ids.

    ``n_hit`` counts the words inside any occurrence of a benchmark passage; ``item_ids`` lists
    the items whose passages occur, as strings in order. ``slack`` 0 finds exact phrases. NULL
    texts have no words; items without words match nothing; repeated items and rows count
    separately; an empty benchmark hits nothing.
    """
    passages = stored(list_passages(benchmark, item_id_col, item_text_col, window).withColumn(
        "passage", F.monotonically_increasing_id()), "passages")
    index = stored(build_index(documents, term_filter(passages), id_col, text_col), "postings")
    ranked = stored(rank_terms(passages, index), "ranked-passages")
    parts = math.ceil((ranked.agg(F.sum(F.size("items"))).first()[0] or 0) / PASSAGES_AT_ONCE)
    hits = [stored(look_up(index, ranked.where(F.pmod(F.xxhash64("passage"), F.lit(parts)) == part), slack), "passage-hits")
            for part in range(parts)]
    rows = index.select("row", F.col("id").alias(id_col), "n_words")
    if not hits:
        return rows.select(id_col, "n_words", F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("item_ids"))
    merged = reduce(DataFrame.unionAll, hits).groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    return rows.join(merged, "row", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
