"""The corpus stages on made-up documents: each removes what it should and keeps the rest."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(12)


def prose(words):
    return " ".join("".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    base, passage, item = prose(120), prose(60), prose(30)
    texts = [prose(60) + (" nastyword" * 4 if i % 3 == 0 else "") for i in range(90)]
    texts += [base, base, base + " end", prose(50) + passage, prose(50) + passage + " tail é", prose(20) + " " + item, None, "", "one"]
    documents(enumerate(texts)).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages(spark, folder):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {i for i in range(90) if i % 3} | {90, 93, 94, 96, 97, 98}
    assert all(r["exact"] for r in rows.values()) and rows[94]["n_tokens"] < 0.6 * rows[93]["n_tokens"] and rows[96]["n_tokens"] == 0


def test_empty_tables(spark, folder, documents):
    docs = documents([])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
