"""Passage removal against brute-force search on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.repeats import Passages, covered, repeated_spans
from tablewright.llm.substring_dedup import earlier_windows, remove_known_passages
from tablewright.llm.suffix_dedup import remove_repeated_strings

from .test_text_operators import ODD, documents


def made_up_texts(seed, n=70):
    """Texts that share passages, some with single edits, some periodic."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "é"] + [f"w{i}" for i in range(60)]
    phrase = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passages = [phrase(rng.randrange(8, 60)) for _ in range(8)]
    rows = list(ODD)
    for i in range(n):
        words = phrase(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            copy = list(rng.choice(passages))
            if rng.random() < 0.5:
                copy[rng.randrange(len(copy))] = "edited"
            words += copy[rng.randrange(3):] + phrase(rng.randrange(12))
        rows.append((rng.choice([i, i, i, 3]), rng.choice([" ", "  ", "\n"]).join(words)))
    return rows + [(400, "z" * 90), (401, "ab" * 50), (402, "ab" * 30)]


@pytest.mark.parametrize("crowded", [2, 1000])
def test_known_passages(spark, crowded):
    length, rows, least = 12, made_up_texts(1), {}
    order = lambda d: 10**9 if d is None else d
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    for (d, _), ws in zip(rows, split):
        for i in range(len(ws) - length + 1):
            key = tuple(ws[i:i + length])
            least[key] = min(order(d), least.get(key, 10**9))
    want = Counter()
    for (d, _), ws in zip(rows, split):
        gone = {j for i in range(len(ws) - length + 1) if least[tuple(ws[i:i + length])] < order(d)
                for j in range(i, i + length)}
        want[d, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)] += 1
    got = Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode())
                  for r in remove_known_passages(documents(spark, rows), length, crowded=crowded).collect())
    assert got == want and sum(k[2] > 0 for k in want) > 20
    assert remove_known_passages(documents(spark, rows).limit(0), length).count() == 0


@pytest.mark.parametrize("crowded,length", [(2, 40), (1000, 40), (1000, 100)])
def test_repeated_strings(spark, crowded, length):
    rows, places = made_up_texts(2), defaultdict(int)
    for _, t in rows:
        b = (t or "").encode()
        for i in range(len(b) - length + 1):
            places[b[i:i + length]] += 1
    want = Counter()
    for d, t in rows:
        b, gone = (t or "").encode(), set()
        for i in range(len(b) - length + 1):
            if places[b[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        want[d, len(b), len(gone), spans, bytes(c for i, c in enumerate(b) if i not in gone)] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(
        documents(spark, rows), length, crowded=crowded).collect())
    assert got == want and sum(k[2] > 0 for k in want) > 20
    assert remove_repeated_strings(documents(spark, rows).limit(0), length).count() == 0


def test_documents_that_share_a_row_hash_keep_their_own_spans(spark):
    shared = " ".join(f"p{i}" for i in range(20))
    rows = [(7, 1, f"a {shared} b"), (7, 2, f"c d e f {shared} g"), (7, 3, "short"), (8, 4, "w " * 5 + shared)]
    frame = spark.createDataFrame(rows, "uid long, doc long, text string").withColumn("text", F.col("text").cast("binary"))
    kind = Passages(words=True, length=12, gram=2, earlier_only=True, compare=earlier_windows)
    got = {r.doc: set(np.flatnonzero(covered(40, r.spans)).tolist()) for r in repeated_spans(frame, kind, 1000).collect()}
    assert got == {2: set(range(4, 24)), 4: set(range(5, 25))}
