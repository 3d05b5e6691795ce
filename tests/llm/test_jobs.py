"""Whole corpus jobs on the given tables, column by column, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm import jobs
from tablewright.sources.tables import read_table

from .test_text_operators import brute_fingerprint, words

NO_ID = float("inf")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, root):
    """(doc_id, text) of every document."""
    return [tuple(r) for r in read_table(spark, root, "documents").select("doc_id", "text").collect()]


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def windows(symbols, length):
    return [hash(tuple(symbols[i:i + length]) if isinstance(symbols, list) else symbols[i:i + length])
            for i in range(len(symbols) - length + 1)]


def spread(starts, length, size):
    """Which of ``size`` symbols lie in a window of ``length`` at one of ``starts``."""
    hit, end = [False] * size, 0
    for s in sorted(starts):
        for i in range(max(s, end), s + length):
            hit[i] = True
        end = s + length
    return hit


def test_known_passage_removal(spark, root, texts):
    split, least, want = [words(t) for _, t in texts], {}, Counter()
    for (d, _), ws in zip(texts, split):
        for w in windows(ws, 50):
            least[w] = min(least.get(w, NO_ID), NO_ID if d is None else d)
    for (d, _), ws in zip(texts, split):
        gone = spread([i for i, w in enumerate(windows(ws, 50)) if least[w] < (NO_ID if d is None else d)], 50, len(ws))
        kept = " ".join(w for w, g in zip(ws, gone) if not g)
        want[d, len(ws), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert rows(jobs.known_passage_removal(spark, root)) == want


def test_repeated_string_removal(spark, root, texts):
    data = [(t or "").encode() for _, t in texts]
    count = Counter(w for b in data for w in windows(b, 200))
    want = Counter()
    for (d, _), b in zip(texts, data):
        gone = spread([i for i, w in enumerate(windows(b, 200)) if count[w] > 1], 200, len(b))
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want[d, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert rows(jobs.repeated_string_removal(spark, root)) == want


def test_near_duplicate_components(spark, root, texts):
    prints = {t: brute_fingerprint(t) for t in {t for _, t in texts}}
    distinct, component = set(prints.values()), {}
    for start in distinct:
        if start not in component:
            component[start], front = start, [start]
            while front:
                at = front.pop()
                near = [p for p in distinct if p not in component and (p ^ at).bit_count() <= 3]
                component.update(dict.fromkeys(near, start))
                front += near
    least = defaultdict(lambda: NO_ID)
    for d, t in texts:
        if d is not None:
            least[component[prints[t]]] = min(least[component[prints[t]]], d)
    want = Counter()
    for d, t in texts:
        name = least[component[prints[t]]]
        want[d, f"{prints[t]:016x}", None if name == NO_ID else name] += 1
    assert rows(jobs.near_duplicate_components(spark, root).select("doc_id", "fingerprint", "component_id")) == want


def test_benchmark_overlap(spark, root, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    passages = defaultdict(set)
    for item, text in read_table(spark, root, "benchmark").select("item_id", "text").collect():
        ws = split(text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            passages[tuple(ws[i:i + 10])].add(item)
    lengths, want = {len(p) for p in passages}, Counter()
    for d, t in texts:
        ws, hit, items = split(t), set(), set()
        for n in lengths:
            for i in range(len(ws) - n + 1):
                found = passages.get(tuple(ws[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        names = ",".join(sorted(str(i) for i in items if i is not None))
        want[d, len(ws), len(hit), sum(i is not None for i in items), hashlib.sha256(names.encode()).hexdigest(), bool(hit)] += 1
    assert rows(jobs.benchmark_overlap(spark, root)) == want
