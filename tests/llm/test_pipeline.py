"""The corpus pipeline on made-up documents, stage by stage."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

from .test_quality import made_up
from .test_text_operators import ODD


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of made-up tables: good and bad texts, copies, a shared passage, a leaked benchmark item."""
    rng = random.Random(6)
    rows = {i: t for i, t, _ in made_up(400)}
    phrase = lambda n: " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
    item, passage = phrase(14), phrase(60)
    rows[401] = rows[1]
    rows[402] = rows[2] + " end"
    rows[3] += " " + passage
    rows[5] = passage + " " + rows[5]
    rows[6] += " " + item
    docs = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in rows.items()]
    docs += [(d, t, None, None, None) for d, t in ODD]
    root = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").selectExpr(
        "*", "doc_id + 1 AS id", "'x' AS _same", "7 AS copies", "8L AS taken").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, good) for i, _, good in made_up(400)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, passage


def test_stages_take_effect(spark, tables):
    root, passage = tables
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.columns == columns
    good, single, cut, clean, mixed = kept
    assert not any(i in good for i in range(0, 400, 4)) and all(i in good for i in range(400) if i % 4)
    assert {1, 2} <= set(single) and not {401, 402} & set(single) and all(i in single for i in range(400) if i % 4)
    assert set(cut) == set(single) and passage[40:-40] not in cut[3] + cut[5] and cut[7] == single[7]
    assert set(cut) - set(clean) == {6}
    assert 0 < len(mixed) <= len(clean) and docs.where("taken <= 0 OR copies NOT BETWEEN 1 AND 3").count() == 0


def test_run_and_empty_stages(spark, tables):
    root, _ = tables
    assert corpus_pipeline.run(spark, root).count() > 0
    empty = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert all(stage(spark, empty, root).count() == 0 for _, stage in corpus_pipeline.STAGES)
