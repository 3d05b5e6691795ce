"""Corpus operators against brute-force definitions on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import decontamination, mixing, simhash, token_counts
from tablewright.llm.components import connected_components

# Made-up rows: NULLs, empty and odd texts, repeated rows.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One two"), (904, "One two"), (None, "no id here at all"),
       (905, "é ü   ß"), (906, "x" * 5000), (907, "a b " * 3000)]


def documents(spark, rows):
    """Documents with additional columns whose names clash with those the operators use inside."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "1 AS id", "'k' AS key")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_fingerprint(text):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(lowered[i:i + 3]) for i in range(max(1, len(lowered) - 2))] if lowered else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = list(ODD)
    for i in range(60):
        base = [rng.choice("ab cd ef gh ij kl mn".split()) + str(rng.randrange(40)) for _ in range(rng.randrange(3, 300))]
        rows.append((i, " ".join(base)))
        for copy in range(rng.randrange(4)):
            changed = list(base)
            changed[rng.randrange(len(changed))] = "changed"
            rows.append((100 + 4 * i + copy, " ".join(changed)))
    got = {(r.doc_id, r.fingerprint & (2**64 - 1), r.component_id)
           for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min([d for (d, _), h in zip(rows, group) if h == g and d is not None], default=None) for g in group}
    assert got == {(d, p, least[g]) for (d, _), p, g in zip(rows, prints, group)}
    assert simhash.near_duplicates(documents(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [3, 10**6])
def test_crowded_groups_keep_every_link(spark, crowded):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(60)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), 3, crowded).collect()
    parent = {p: p for (p,) in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    mask = 2**64 - 1
    for (a,) in signed:
        for (b,) in signed:
            near = bin((a ^ b) & mask).count("1") <= 3
            assert not near or root(a) == root(b)
    assert all(bin((a ^ b) & mask).count("1") <= 3 or root(a) == root(b) for a, b in links)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert got == want


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = [(1, "a<|endoftext|>b  <|endoftext|>"), (2, "it's 12  spaces\n\n  end "), (3, "日本語   mixed text🙂")]
    rows = ODD + special
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit)
                  for r in token_counts.token_counts(documents(spark, rows), open(path, encoding="utf-8").read()).collect())
    library = Tokenizer.from_file(path)
    n = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    assert got == Counter((d, len((t or "").encode()), k, k > 1024) for (d, t), k in zip(rows, n))


@pytest.mark.parametrize("at_once", [decontamination.PASSAGES_AT_ONCE, 40])
@pytest.mark.parametrize("slack", [0])
def test_passages_equal_a_scan(spark, slack, at_once, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", at_once)
    rng = random.Random(3)
    vocabulary = ["the", "of", "Été", "x1", "ab", "q"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "."]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 14, 25]))) for i in range(12)] + [(50, None), (51, "..."), (3, "of the q")]
    docs = ODD + [(i, text(40) + " " + rng.choice(items)[1].__str__().upper().replace("É", "é") + " " + text(20))
                  for i in range(40)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = Counter()
    for d, t in docs:
        ws, hit, found = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            for window in ([p[i:i + 10] for i in range(max(1, len(p) - 9))] if p else []):
                for s in range(len(ws) - len(window) + 1):
                    if ws[s:s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        found.add(str(item))
        want[d, len(ws), len(hit), tuple(sorted(found))] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids))
                  for r in decontamination.find_passages(documents(spark, docs), bench).collect())
    assert got == want and any(k[2] for k in want)
    assert decontamination.find_passages(documents(spark, docs), bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_proximity_matches_allow_gaps(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = documents(spark, [(1, "alpha x beta gamma"), (2, "alpha x y z beta gamma"), (3, "alpha beta gamma")])
    hits = lambda slack: {r.doc_id for r in decontamination.find_passages(docs, bench, slack=slack).collect() if r.n_hit}
    assert hits(0) == {3} and hits(1) == {1, 3}


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randrange(40)), rng.choice(["a", "a", "a", "a", "b", "Z", "é", None])) for i in range(900)]
    rows += [(d, t, "odd") for d, t in ODD[:6]] + [(2000, None, "void")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS key")
    got = mixing.mix_sources(frame).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(frame.repartition(7)).collect()))
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len(words(t))) for d, t, _ in rows)
    total = Counter()
    for _, t, s in rows:
        total[s] += len(words(t))
    order = sorted([s for s in total if s is not None]) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        left = sum(total.values()) - sum(3 * total[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: 3 * total[s] if s in capped else left * weight[s] / free for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * total[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in got:
        assert r.source_size == total[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 40 for s in order)


def test_better_documents_are_taken_first(spark):
    rows = [(i, "w w w w", "a" if i < 4000 else "b", 4.0 if i % 2 else 1.0) for i in range(8000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, q double")
    mixed = mixing.mix_sources(frame, F.col("q"), weights=(1, 3)).where("source = 'a'")
    good, bad = (mixed.where(f"doc_id % 2 = {k}").agg(F.sum("taken")).first()[0] for k in (1, 0))
    assert good > 1.5 * bad
