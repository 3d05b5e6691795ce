"""Quality scores and rules on made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tablewright.llm import perplexity, quality_classifier, word_pairs

from .test_text_operators import ODD, documents


def made_up(n, seed=0):
    """(id, text, label): plain sentences, and the same with a symbol after each word."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "river", "town", "Stone", "été"] + ["".join(rng.choices("abdeiklmnorst", k=6)) for _ in range(300)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        bad = i % 4 == 0
        rows.append((i, " ".join(w + rng.choice(["###", "$$$", "%%%"]) if bad else w for w in words) + ".", int(not bad)))
    return rows


def test_classifier_on_held_out_rows(spark):
    frame = spark.createDataFrame(made_up(600), "doc_id long, text string, label int")
    weights = quality_classifier.fit(frame.where("doc_id < 400"))
    assert np.array_equal(weights, quality_classifier.fit(frame.where("doc_id < 400").repartition(5)))
    scored = quality_classifier.classify(frame.where("doc_id >= 400"), weights).join(frame, "doc_id").collect()
    assert sum(r.predicted == r.label for r in scored) >= 0.97 * len(scored)
    odd = quality_classifier.classify(documents(spark, ODD), weights).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.classify(frame.limit(0), weights).count() == 0


def test_contradicting_and_held_out_labels_are_not_learned(spark):
    rows = made_up(300)
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = frame.selectExpr("doc_id", "label AS quality")
    odd = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None), (99999, 0)], "doc_id long, quality int")
    flipped = labels.selectExpr("doc_id", "IF(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2, 1 - quality, quality) AS quality")
    base = quality_classifier.fit_from_labels(frame, labels.where("doc_id <> 1"))
    assert np.array_equal(base, quality_classifier.fit_from_labels(frame, flipped.where("doc_id <> 1").union(odd)))


def test_rules_and_bands(spark):
    rows = [(i, t, "en") for i, t, _ in made_up(200)] + [(d, t, None) for d, t in ODD]
    rows += [(500, "a b c d\n\na b c d\n a b c d \n" * 9, "en"), (501, "w" + " é|x" * 60, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS id", "2 AS entropy")
    want = Counter()
    for d, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[d, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
             len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)] += 1
    got = perplexity.judge_quality(frame).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept for r in got if r.base_failed)
    kept = {r.doc_id: r.kept for r in got}
    assert sum(kept[i] for i, _, label in made_up(200) if label) >= 0.97 * 150
    assert perplexity.judge_quality(frame.limit(0)).count() == 0


def test_copies_of_one_text_leave_the_others_in_the_band(spark):
    good = [t for _, t, label in made_up(200) if label]
    rows = list(enumerate(good + good[:1] * 600))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'fr' AS lang")
    got = {r.doc_id: r.kept for r in perplexity.judge_quality(frame).collect()}
    assert sum(got[i] for i in range(len(good))) >= 0.97 * len(good)
    assert all(got[i] for i in range(len(good), len(rows)))


def test_shuffled_words_are_rejected(spark):
    """Made-up language in which each word has few successors; some texts have their words in random order.

    All words begin and end alike, so the letters around a space do not give the order away.
    """
    rng = random.Random(5)
    vocabulary = ["ann" + "".join(rng.choices("abdeiklmnorst", k=4)) + "nna" for _ in range(300)]
    after = {w: rng.sample(vocabulary, 4) for w in vocabulary}
    rows = []
    for i in range(330):
        words = [rng.choice(vocabulary)]
        while len(words) < 150:
            words.append(rng.choice(after[words[-1]]))
        if i >= 300:
            rng.shuffle(words)
        rows.append((i, " ".join(words), "en"))
    got = {r.doc_id: r.kept for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert sum(got[i] for i in range(300)) >= 0.97 * 300
    assert not any(got[i] for i in range(300, 330))


def test_word_pair_entropies_follow_the_counts(spark, monkeypatch):
    """Entropies from many shards equal those of plain counts, per language."""
    monkeypatch.setattr(word_pairs, "SHARD", 2000)
    rows = [(i % 2, i, t.encode()) for i, t, _ in made_up(60)] + [(1, 60, b""), (-3, 61, b"one two one two one")]
    frame = spark.createDataFrame(rows, "lang_id int, print long, text binary").repartition(3)
    number = word_pairs.frequent_words(frame)
    pairs = {}
    for lang, i, text in rows:
        words = [word_pairs.START] + [number[w] for w in text.split()]
        pairs[i] = [(lang, a, b) for a, b in zip(words, words[1:])]
    count = Counter(p for found in pairs.values() for p in found)
    want = {}
    for lang in (0, 1, -3):
        mine = {p: n for p, n in count.items() if p[0] == lang}
        taken = word_pairs.discounts([sum(n == k for n in mine.values()) for k in range(1, 5)])
        before = Counter(b for _, _, b in mine)
        lower = word_pairs.discounts([sum(n == k for n in before.values()) for k in range(1, 5)])
        spare = sum(lower[min(n, 3)] for n in before.values()) / word_pairs.NUMBERS
        total, freed = Counter(), Counter()
        for (_, a, _), n in mine.items():
            total[a] += n
            freed[a] += taken[min(n, 3)]
        for i, found in pairs.items():
            if found and found[0][0] == lang:
                want[lang, i] = -np.mean([np.log((count[p] - taken[min(count[p], 3)] + freed[p[1]] * (
                    before[p[2]] - lower[min(before[p[2]], 3)] + spare) / len(mine)) / total[p[1]]) for p in found])
    got = {(r.lang_id, r.print): r.word_entropy for r in word_pairs.word_entropies(frame).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    text = bytes(rng.choice(list(b"ab c.A1"), 4000).astype(np.uint8))
    keys, counts = np.unique(perplexity.packed_ngrams(text).astype(np.int64), return_counts=True)
    model = perplexity.KneserNey(keys, counts)
    for context in [int(k) >> perplexity.BITS for k in keys[:20]] + [63, 63 << 6, 12345]:
        every = (context << perplexity.BITS) + np.arange(1 << perplexity.BITS)
        assert abs(np.exp(model.log_probability(every)).sum() - 1) < 1e-6
