"""Packing: exact round trip of token ids, and padding of the planned patterns."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablewright.llm.packing import pack, pattern_places, shortest_pack_first, token_pieces

# Made-up rows: NULLs, empty and very long texts, repeated rows, a special string inside a text.
TEXTS = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "no id"), (4, "a<|endoftext|>b é漢字 👩‍👩‍👧 \x1c"),
         (5, "word " * 5000), (6, " \n\t" * 300), (7, "x" * 3000)]


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_sequences_hold_every_token_once(spark):
    rng = random.Random(2)
    rows = TEXTS + [(i, " ".join(rng.choice(["alpha", "Bé", "12", "..."]) for _ in range(rng.randrange(400)))) for i in range(10, 200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS length")
    packed = pack(token_pieces(documents, definition(), width=128), ["doc_id", "start", "ids"], width=128).collect()
    library = Tokenizer.from_str(definition())
    expected = Counter((doc, (*library.encode(text or "", add_special_tokens=False).ids, 0)) for doc, text in rows)
    pieces = defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start % 128 == 0
        pieces[r.doc_id, r.start].append(ids)
    for doc, ids in expected:
        for start in range(0, len(ids), 128):
            assert pieces[doc, start].count(list(ids[start:start + 128])) >= expected[doc, ids]
    assert sum(r.length for r in packed) == sum(n * len(ids) for (_, ids), n in expected.items())
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert set(sequences) == set(range(len(sequences)))


def test_empty_table_gives_no_sequences(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(documents, definition()), ["doc_id", "start"]).count() == 0


def test_patterns_use_the_histogram_up_with_little_padding():
    rng = random.Random(4)
    histogram = Counter(min(1024, 1 + int(rng.expovariate(1 / 300))) for _ in range(20000))
    patterns = shortest_pack_first(histogram, 1024)
    used = Counter()
    for count, runs in patterns:
        for length, copies in runs:
            used[length] += count * copies
    assert used == histogram
    packs, tokens = sum(count for count, _ in patterns), sum(n * c for n, c in histogram.items())
    assert packs * 1024 < 1.01 * tokens
    ranks = Counter()
    for length, first, last, *_ in pattern_places(patterns):
        assert first == ranks[length]
        ranks[length] = last + 1
    assert ranks == histogram
