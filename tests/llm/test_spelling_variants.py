"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablewright.llm.spelling_variants import group_variants, near_words, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_variants(counts: dict[str, int]) -> set:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    return {(w, forms[w], root(w), n, len(near[w]), forms[w] and counts[forms[w]]) for w, n in counts.items()}


@pytest.mark.parametrize("longest", [6, 40])
def test_variants_equal_all_pairs(spark, longest):
    rng = random.Random(8)
    words = {"".join(rng.choice("abcéÀ") for _ in range(rng.randrange(4, 10))) for _ in range(500)} | {"a" * n for n in range(1, 60)}
    counts = {w: rng.choice([1, 1, 2, 3, 5, 9, 20, 50]) for w in words}
    for _ in range(3):   # made-up misspellings, also of long words
        word = "".join(rng.choice("xyz") for _ in range(70))
        counts |= {word: 100, word[:-1]: 40, "y" + word: 7, word[:30] + "q" + word[31:]: 3, word[:50] + "k" + word[50:]: 3}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n int").selectExpr("*", "1 AS key", "2 AS root")
    assert {tuple(r) for r in group_variants(table, longest=longest).collect()} == brute_variants(counts)


def test_word_counts_and_empty_table(spark):
    texts = ["Straße STRASSE straße, strasse2strasse", None, "", "Ünder ünder Ünder " * 3, "x" * 100_000]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "'k' AS word")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in word_counts(documents, min_count=2).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    assert group_variants(word_counts(documents.limit(0))).count() == 0


def test_very_long_words(spark):
    word = "acgt" * 25_000
    rows = [(word, 9), (word[:-1], 4), (word[:70_000] + "t" + word[70_001:], 2)]
    got = {(r.n, r.form_n, r.n_near) for r in group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == {(9, None, 1 + (word[70_000] != "t")), (4, 9, 1), (2, 9, 1)}


def test_neighbourhoods_are_not_gathered(spark, tmp_path):
    spark.createDataFrame([("about", 3), ("abouts", 1)], "word string, n long").write.parquet(f"{tmp_path}/words")
    plan = near_words(spark.read.parquet(f"{tmp_path}/words"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
