"""Operators against brute-force versions on small rows built here, odd rows included
(ties, NULLs, empty groups, one hot group)."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.hashing import unit_hash
from tablewright.operators.ordering import hash_bucket, ordered_positions, running_totals
from tablewright.operators.profile import crosstab, exact_quantiles, gaussian_density, histogram
from tablewright.operators.selection import correlated_drop
from tablewright.operators.text import damerau_levenshtein, deletion_variants, indel_replace_cost


def test_unit_hash_matches_md5(spark):
    keys = ["a", "loan-7", "12345", ""]
    got = {r["k"]: r["u"] for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select("k", unit_hash("k").alias("u")).collect()}
    for k in keys:
        want = int(hashlib.md5(f"{k}:42".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert got[k] == pytest.approx(want, abs=0)


@pytest.mark.parametrize("use_hash_bucket", [True, False])
def test_ordered_positions_match_sort(spark, use_hash_bucket):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c"]), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, u double").repartition(7)
    bucket = hash_bucket("u", 8) if use_hash_bucket else None
    out = ordered_positions(df, ["u", "id"], partition_by=["g"], bucket=bucket, n_buckets=8,
                            with_group_size=True).collect()
    for g in "abc":
        want = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        got = sorted((r for r in out if r["g"] == g), key=lambda r: r["position"])
        assert [r["id"] for r in got] == [r[0] for r in want]
        assert [r["position"] for r in got] == list(range(1, len(want) + 1))
        assert all(r["group_size"] == len(want) for r in got)


def test_running_totals_descending(spark):
    rows = [(float(s), p, q) for s, p, q in zip(range(40), [1, 0] * 20, [0, 1, 1, 0] * 10)]
    df = spark.createDataFrame(rows, "s double, p int, q int").repartition(5)
    out = {r["s"]: (r["tp"], r["fp"]) for r in running_totals(df, [F.col("s").desc()], {"tp": "p", "fp": "q"},
                                                                n_buckets=4).collect()}
    for s, _, _ in rows:
        assert out[s] == (sum(r[1] for r in rows if r[0] >= s), sum(r[2] for r in rows if r[0] >= s))


def test_exact_quantiles_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(x)) for x in rng.integers(0, 50, 400)] + [("one", 7.0), ("null_only", None)]
    rows += [(None, 1.0), (None, 3.0), ("ties", 2.0), ("ties", 2.0), ("ties", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["g"]).collect()}
    for g in ["hot", "one", None, "ties"]:
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in [("q1", 25), ("med", 50), ("q3", 75)]:
            assert got[g][name] == pytest.approx(float(np.percentile(vals, p)))
    assert "null_only" not in got


def _edits1(w: str, alphabet: str) -> set[str]:
    splits = [(w[:i], w[i:]) for i in range(len(w) + 1)]
    out = {a + b[1:] for a, b in splits if b}
    out |= {a + b[1] + b[0] + b[2:] for a, b in splits if len(b) > 1}
    out |= {a + c + b[1:] for a, b in splits if b for c in alphabet}
    out |= {a + c + b for a, b in splits for c in alphabet}
    return out


def test_edit_measures_against_enumerated_edits():
    rng = random.Random(7)
    alphabet = "abc"
    for _ in range(200):
        a = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4)))
        one = _edits1(a, alphabet)
        two = set().union(*(_edits1(x, alphabet) for x in one))
        for b in {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5))) for _ in range(10)}:
            d = damerau_levenshtein(a, b)
            expect = 0 if a == b else 1 if b in one else 2 if b in two else 3
            assert min(d, 3) == expect, (a, b, d)
    assert indel_replace_cost("cat", "cut") == 2
    assert indel_replace_cost("cat", "cart") == 1
    assert indel_replace_cost("ab", "ba") == 2


def test_deletion_variants_meet_within_two_edits(spark):
    words = ["kalo", "kaol", "klo", "kalos", "xyz", "ka"]
    got = {r["w"]: set(r["v"]) for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select("w", deletion_variants("w").alias("v")).collect()}
    for a, b in itertools.product(words, words):
        if damerau_levenshtein(a, b) <= 2:
            assert got[a] & got[b], (a, b)


def test_histogram_and_density_match_numpy(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 10.0, 10.0, None]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(vals)], "v double, g string")
    h = {(r["g"], r["bin"]): r["n"] for r in histogram(df, "v", 3, group_by="g").collect()}
    assert sum(h.values()) == 6 and h[("b", 2)] == 1 and h[("a", 2)] == 1
    x = np.array([v for v in vals if v is not None])
    dens = sorted(gaussian_density(df, "v", 5).collect(), key=lambda r: r["j"])
    hbw = 1.06 * x.std(ddof=1) * len(x) ** -0.2
    for r in dens:
        want = np.mean(np.exp(-((r["x"] - x) / hbw) ** 2 / 2) / (hbw * np.sqrt(2 * np.pi)))
        assert r["density"] == pytest.approx(want)


def test_crosstab_margins_add_up(spark):
    rows = [("M", "a")] * 3 + [("F", "a")] + [("F", "b")] * 2
    out = {(r["gender"], r["age"]): r for r in crosstab(spark.createDataFrame(rows, "gender string, age string"),
                                                         "gender", "age").collect()}
    assert out[("ALL", "ALL")]["n"] == 6 and out[("F", "ALL")]["n"] == 3 and out[("ALL", "a")]["n"] == 4
    assert out[("M", "a")]["row_share"] == 1.0 and out[("F", "b")]["col_share"] == 1.0
    e = 3 * 4 / 6
    assert out[("M", "a")]["chi2"] == pytest.approx((3 - e) ** 2 / e)
    assert out[("ALL", "a")]["chi2"] is None


def test_correlated_drop_rule():
    corr = {("a", "b"): 0.9, ("a", "c"): 0.8, ("b", "c"): 0.1, ("a", "d"): 0.0, ("b", "d"): 0.0, ("c", "d"): 0.0}
    mean_abs, dropped = correlated_drop(corr, ["a", "b", "c", "d"], 0.7)
    assert dropped == {"a"}
    assert mean_abs["a"] == pytest.approx((1 + 0.9 + 0.8 + 0) / 4)
