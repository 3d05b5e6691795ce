"""Python reductions over groups of any size."""

from __future__ import annotations

import random

import pandas as pd

from tablewright.operators.callables import fold_groups
from tablewright.plans import frequent_shoppers


def test_one_very_large_group_is_seen_in_batches(spark):
    rows = [("big" if i % 10 else None if i % 20 else "small", i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    try:
        update = lambda s, d: (len(d) + (s[0] if s else 0), int(d.v.max()) if s is None else max(s[1], int(d.v.max())), max(len(d), s[2] if s else 0))
        merge = lambda a, b: (a[0] + b[0], max(a[1], b[1]), max(a[2], b[2]))
        got = {r.g: tuple(r)[1:] for r in fold_groups(df, ["g"], update, merge, lambda s: pd.DataFrame([s], columns=["n", "top", "most"]),
                                                      "n long, top long, most long").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {g: v[:2] for g, v in got.items()} == {"big": (18_000, 19_999), None: (1_000, 19_990), "small": (1_000, 19_980)}
    assert all(v[2] <= 500 for v in got.values())


def test_counters_keep_every_frequent_shopper(monkeypatch):
    monkeypatch.setattr(frequent_shoppers, "ONE_IN", 10)
    visits = [7] * 30 + [8] * 25 + list(range(100, 245))
    random.Random(1).shuffle(visits)
    state = None
    for i in range(0, 200, 20):
        state = frequent_shoppers._count(state, pd.DataFrame({"user_id": visits[i:i + 20]}))
        assert len(state) < 10
    assert {7, 8} <= set(state.index)
