"""Neighbours found against a search of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from cardlake.llm.nearest import Hashing, nearest, search_shard


def plain(rows, ids, k):
    found = {}
    for q, v in rows:
        if q in ids:
            others = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))
            found[q] = [i for _, i in others[:k]]
    return found


def gathered(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.standard_normal(16) * (1 + i % 3)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest(df, "id % 20 = 0", k=10, shard_rows=700)
    found, true = gathered(out), plain(rows, set(range(0, 3000, 20)), 10)
    assert found.keys() == true.keys()
    assert np.mean([len(set(found[q]) & set(true[q])) / 10 for q in true]) >= 0.9
    vectors = dict(rows)
    for r in out.limit(50).collect():
        assert abs(r["score"] - np.dot(vectors[r["query_id"]], vectors[r["vec_id"]])) < 1e-9


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(8)
    ahead = rng.standard_normal((5, 16))
    rows = list(enumerate(np.concatenate([ahead, -ahead]).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert gathered(nearest(df, "true")) == plain(rows, set(range(10)), 20)


def test_odd_rows_ties_and_copies(spark):
    same = [(i, [1.0, 0.0]) for i in range(40)]
    odd = [(100, None), (120, [0.0, 0.0]), (140, [float("nan"), 1.0]), (160, [None, 1.0]), (180, []), (None, [1.0, 1.0]), (7, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in same + odd], "vec_id long, embedding array<double>, id string")
    everywhere = Hashing(success=2.0)
    found = gathered(nearest(df, "id % 20 = 0", k=3, hashing=everywhere, shard_rows=5))
    assert found == {0: [1, 2, 3], 20: [0, 1, 2]}
    assert nearest(df.limit(0), "true").count() == 0
    assert gathered(nearest(df.where("vec_id = 20"), "true")) == {}


def test_queries_in_several_groups_give_the_same(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame(list(enumerate(rng.standard_normal((400, 8)).tolist())), "vec_id long, embedding array<double>")
    once, grouped = (sorted(map(tuple, nearest(df, "id % 4 = 0", k=5, shard_rows=90, query_rows=n).collect())) for n in (1000, 30))
    assert once == grouped and len(once) == 500


def test_memory_of_a_shard_does_not_grow_with_its_queries():
    rng = np.random.default_rng(4)
    index = pd.DataFrame({"id": range(4000), "bucket": 0, "vector": list(rng.standard_normal((4000, 8)))})
    queries = pd.DataFrame({"id": range(4000), "vector": index["vector"], "buckets": [[0]] * 4000})
    tracemalloc.start()
    found = search_shard(3, cells=400_000)(index, queries)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 12_000
    assert most < 8 * 4000 * 4000 / 4  # a quarter of all scores at once
