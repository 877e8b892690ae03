"""Approximate nearest neighbours by inner product, with multi-probe p-stable hashing.

Each table cuts a few random projections of the vectors' directions into
intervals; a bucket is one interval per projection. A query visits buckets in
the order of the estimated chance that a neighbour lies there, until the chance
of having met it is high enough, and the candidates of all tables are ranked by
their exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import stored


@dataclass(frozen=True)
class Hashing:
    """How directions are hashed and how far a query looks.

    ``projections`` per table, each cut into intervals of ``width`` (a unit
    vector's projection has deviation 1). ``similarities`` are the cosines that
    a neighbour may have; the chance of a bucket is the mean over them.
    ``success`` is the estimated chance per table to meet a neighbour.
    """

    tables: int = 2
    projections: int = 4
    width: float = 1.2
    similarities: tuple[float, ...] = (0.35, 0.5, 0.98)
    success: float = 0.88
    beam: int = 4096
    seed: int = 17

    def drawn(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng([self.seed, size])
        return rng.standard_normal((size, self.tables, self.projections)), rng.uniform(0, self.width, (self.tables, self.projections))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        axes, shift = self.drawn(vectors.shape[1])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cells = np.floor((np.einsum("nd,dtp->ntp", unit, axes) + shift) / self.width).astype(np.int64)
        return np.stack([self.named(t, cells[:, t]) for t in range(self.tables)], axis=1)

    def named(self, table: int, cells: np.ndarray) -> np.ndarray:
        """One number for a table's intervals on the last axis; two buckets that share it only add candidates."""
        mixed = np.full(cells.shape[:-1], table, np.int64)
        for p in range(cells.shape[-1]):
            mixed = (mixed + cells[..., p]) * 6364136223846793005 + 1442695040888963407
        return mixed

    def probes(self, vector: np.ndarray) -> list[np.ndarray]:
        """For each table the buckets to visit, likeliest first."""
        axes, shift = self.drawn(len(vector))
        at = np.einsum("d,dtp->tp", vector / np.linalg.norm(vector), axes)
        cells = np.arange(math.floor(-5 / self.width), math.ceil(5 / self.width) + 2)
        found = []
        for table in range(self.tables):
            chance, chosen = np.ones((1, len(self.similarities))), np.zeros((1, 0), np.int64)
            for p in range(self.projections):
                edges = np.append(cells, cells[-1] + 1) * self.width - shift[table, p]
                below = np.array([[_normal((e - s * at[table, p]) / math.sqrt(1 - s * s)) for e in edges] for s in self.similarities])
                step = np.diff(below, axis=1).T
                chance = (chance[:, None, :] * step[None]).reshape(-1, len(self.similarities))
                chosen = np.concatenate([np.repeat(chosen, len(cells), axis=0), np.tile(cells, len(chosen))[:, None]], axis=1)
                best = np.argsort(-chance.mean(axis=1), kind="stable")[: self.beam]
                chance, chosen = chance[best], chosen[best]
            met = np.cumsum(chance.mean(axis=1))
            found.append(self.named(table, chosen[: np.searchsorted(met, self.success) + 1]))
        return found


def _normal(z: float) -> float:
    return 0.5 * (1 + math.erf(z / math.sqrt(2)))


def searchable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` in double precision, without rows that have no direction.

    Rows with a null id, and vectors that are null, empty, all zero or hold a
    null or non-finite component, take no part. Of rows with the same id the
    smallest vector counts.
    """
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where("id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> coalesce(x, 0) != 0)")
        .where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _by_length(series: pd.Series, work) -> pd.Series:
    """``work`` on each matrix of equally long vectors, back in the order of ``series``."""
    out = pd.Series([None] * len(series), index=series.index, dtype=object)
    for _, part in series.groupby(series.map(len)):
        for i, value in zip(part.index, work(np.stack(part.to_list())), strict=True):
            out[i] = value
    return out


def search_shard(k: int, cells: int = 4_000_000):
    """A function that ranks, for the queries sent to a shard, the vectors in the buckets they visit.

    It takes so many queries at a time that their scores are at most about ``cells`` numbers.
    """

    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        if index.empty or queries.empty:
            return nothing
        visits = pd.DataFrame({"query": range(len(queries)), "bucket": queries["buckets"]}).explode("bucket").groupby("bucket")["query"]
        visits = {bucket: q.to_numpy() for bucket, q in visits}
        ids, query_ids, lengths = index["id"].to_numpy(), queries["id"].to_numpy(), queries["vector"].map(len).to_numpy()
        places = []
        for bucket, rows in index.groupby("bucket").indices.items():
            if bucket not in visits:
                continue
            by_size = index["vector"].iloc[rows].map(len).to_numpy()
            for size in np.unique(by_size):
                own, asking = rows[by_size == size], visits[bucket][lengths[visits[bucket]] == size]
                if len(asking):
                    places.append((asking, ids[own], np.stack(index["vector"].iloc[own].to_list())))
        best, step = [nothing], max(1, cells // len(index))
        for start in range(0, len(queries), step):
            found = []
            for asking, own, there in places:
                asking = asking[slice(*np.searchsorted(asking, [start, start + step]))]
                if not len(asking):
                    continue
                wanted = np.stack(queries["vector"].iloc[asking].to_list())
                score = wanted @ there.T
                score[query_ids[asking][:, None] == own[None]] = -np.inf
                if len(own) > k:  # ties with the k-th stay until ids can decide
                    least = np.partition(score, len(own) - k, axis=1)[:, len(own) - k, None]
                    q, v = np.nonzero((score >= least - 1e-12 * np.abs(least)) & (score > -np.inf))
                else:
                    q, v = np.nonzero(score > -np.inf)
                exact = np.einsum("ij,ij->i", wanted[q], there[v])
                found.append(pd.DataFrame({"query_id": query_ids[asking[q]], "vec_id": own[v], "score": exact}))
            if found:
                ranked = pd.concat(found).drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                best.append(ranked.groupby("query_id").head(k))
        return pd.concat(best[1:] or best)

    return run


def nearest(
    vectors: DataFrame, queries: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", hashing: Hashing | None = None, shard_rows: int = 20_000, query_rows: int = 40_000
) -> DataFrame:
    """The ``k`` nearest other rows found for each row that meets ``queries``, by largest inner product.

    Returns ``(query_id, rank, vec_id, score)``, ranks from 1, ties to the
    smaller id. ``queries`` is an SQL condition on ``id``. See ``searchable``
    for rows that take no part; other columns are not read.

    Of equal vectors only the ``k + 1`` smallest ids can be among anyone's
    nearest, so the rest is not indexed. Buckets are packed into shards of about
    ``shard_rows`` rows; a larger bucket is split over several. A task searches one
    shard for about ``query_rows`` queries, so its memory does not grow with the
    table. Queries that meet fewer than ``k`` others are compared with all vectors
    of their length.
    """
    hashing = hashing or Hashing()
    rows = stored(searchable(vectors, id_col, vector_col), "vectors")
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = rows.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")

    @F.pandas_udf("array<bigint>")
    def buckets(series: pd.Series) -> pd.Series:
        return _by_length(series, hashing.keys)

    @F.pandas_udf("array<bigint>")
    def visited(series: pd.Series) -> pd.Series:
        return series.map(lambda v: np.concatenate(hashing.probes(v)))

    index = stored(indexed.select("*", F.posexplode(buckets("vector")).alias("part", "bucket")), "vector-index")
    sizes = index.groupBy("bucket").agg(F.ceil(F.count("*") / shard_rows).alias("pieces"))
    sizes = stored(sizes, "bucket-sizes")
    shards = max(1, math.ceil(index.count() / shard_rows))
    shard = F.pmod(F.xxhash64("bucket", "piece"), F.lit(shards)).alias("shard")
    placed = index.join(sizes, "bucket").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces"))).select(shard, "bucket", "id", "vector")
    asking = rows.where(queries)

    def search(asking: DataFrame, buckets: DataFrame) -> DataFrame:
        """The best of what the queries meet in their ``buckets(id, bucket, pieces)``."""
        groups = max(1, math.ceil(asking.count() / query_rows))
        group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
        visits = (
            buckets.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
            .groupBy("id", group, shard)
            .agg(F.collect_set("bucket").alias("buckets"))
            .join(asking, "id")
        )
        searched = placed.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
        pairs = searched.groupBy("shard", "group").cogroup(visits.groupBy("shard", "group"))
        found = pairs.applyInPandas(search_shard(k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            found.dropDuplicates(["query_id", "vec_id"])
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    first = stored(search(asking, asking.select("id", F.explode(visited("vector")).alias("bucket")).join(sizes, "bucket")), "neighbours")
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asking.join(full, "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return first
    # The first table's buckets hold every vector once.
    homes = index.where("part = 0").select(F.size("vector").alias("length"), "bucket").distinct()
    rest = search(short, short.select("id", F.size("vector").alias("length")).join(homes, "length").join(sizes, "bucket"))
    return first.join(full, first["query_id"] == full["id"], "left_semi").unionByName(rest)
