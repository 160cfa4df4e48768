"""Exact search for the largest inner products with ball trees.

All vectors are indexed in shards, each with a ball tree. A ball's centre and radius bound the
inner product of a query with anything inside, so a branch whose bound is below the query's
current k-th best score is skipped. The k-th scores found in a first, small part of the shards
are shared with all others, which can then skip most of their branches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gelsift.session import stored
from gelsift.sources.tables import read_table

SHARD_ROWS = 20_000
LEAF_ROWS = 128
#: Queries that are compared with all shards in one pass.
QUERY_BLOCK = 4096
SCALE = 1024


@dataclass
class Ball:
    """A node: rows ``start`` to ``end`` of the shard lie within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


@dataclass
class BallTree:
    """Vectors of whole numbers, ordered so that every ball is a run of rows."""

    ids: np.ndarray
    vectors: np.ndarray
    root: Ball

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        order = np.arange(len(ids))

        def ball(start: int, end: int) -> Ball:
            own = vectors[order[start:end]]
            centre = own.mean(axis=0)
            away = np.linalg.norm(own - centre, axis=1)
            node = Ball(start, end, centre, float(away.max()))
            if end - start > LEAF_ROWS:
                far = own[away.argmax()]
                other = own[np.linalg.norm(own - far, axis=1).argmax()]
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own @ (other - far), half)]
                node.children = [ball(start, start + half), ball(start + half, end)]
            return node

        root = ball(0, len(ids))
        return cls(ids[order], vectors[order], root)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int):
        """(query index, vec_id, score) of each query's best ``k`` rows that reach its ``kth`` score."""
        norms = np.linalg.norm(queries, axis=1)
        # Beyond 2^53 doubles no longer hold every whole number; Python's integers do.
        exact = np.abs(self.vectors).max() * np.abs(queries).max(initial=0) * queries.shape[1] < 2**53
        rows, asked = (self.vectors, queries) if exact else (_whole(self.vectors), _whole(queries))
        slack = 1e-9 * norms * np.linalg.norm(self.vectors, axis=1).max() + 1e-6
        kth = kth.copy()
        best: list[list[tuple]] = [[] for _ in queries]

        def bound(node: Ball, at: np.ndarray) -> np.ndarray:
            return queries[at] @ node.centre + norms[at] * node.radius + slack[at]

        def visit(node: Ball, at: np.ndarray, limit: np.ndarray) -> None:
            at = at[limit >= kth[at]]
            if not len(at):
                return
            if node.children:
                left, right = node.children
                low, high = bound(left, at), bound(right, at)
                first = low >= high  # each query enters its more promising ball first
                visit(left, at[first], low[first])
                visit(right, at, high)
                visit(left, at[~first], low[~first])
                return
            scores = asked[at] @ rows[node.start : node.end].T
            ids = self.ids[node.start : node.end]
            good = (scores >= kth[at][:, None]) & (ids[None, :] != query_ids[at][:, None])
            for i in np.flatnonzero(good.any(axis=1)):
                q = at[i]
                found = best[q] + list(zip((-scores[i, good[i]]).tolist(), ids[good[i]].tolist(), strict=True))
                best[q] = sorted(found)[:k]
                if len(best[q]) == k:
                    kth[q] = max(kth[q], -best[q][-1][0])

        everyone = np.arange(len(queries))
        visit(self.root, everyone, bound(self.root, everyone))
        return [(q, vec_id, -int(score)) for q, found in enumerate(best) for score, vec_id in found]


def _whole(x: np.ndarray) -> np.ndarray:
    return np.array([[int(v) for v in row] for row in x], object)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(1024 * x) of each component; rows with a null or non-finite one are left out."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = "vec_id is not null and embedding is not null and size(embedding) > 0"
    return vectors.where(usable).where(~bad).select(F.col("vec_id").cast("long"), x.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def build_index(vectors: DataFrame) -> DataFrame:
    """Ball trees over all ``vectors`` (vec_id, vector), one per row: width, part and tree."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def shard(width: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held.pop(width)).combine_chunks().to_batches()[0]
            ids = rows[0].to_numpy(zero_copy_only=False)
            tree = BallTree.build(ids, _matrix(rows[1], width))
            part = int(ids.sum()) % 8
            return pa.RecordBatch.from_pylist([{"width": width, "part": part, "tree": pickle.dumps(tree)}])

        for b in batches:
            sizes = np.array([len(v) for v in b[1]])
            for width in np.unique(sizes).tolist():
                held.setdefault(width, []).append(b.filter(pa.array(sizes == width)))
                if sum(x.num_rows for x in held[width]) >= SHARD_ROWS:
                    yield shard(width)
        for width in list(held):
            yield shard(width)

    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return stored(vectors.repartition(tasks).mapInArrow(build, "width long, part long, tree binary"), "ball-trees")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query: exact, in whole numbers.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Returns
    query_id, rank (from 1), vec_id and score; equal scores rank by vec_id. A query with fewer
    than ``k`` candidates gets all of them. Only vectors of the query's own length are compared,
    and every row but those with the query's id. Null vectors, and vectors with null or non-finite
    components, take no part. Queries are a stated set: they are sent to the shards in blocks.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors), "whole-vectors")
    index = build_index(whole)
    queries = whole.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    schema = "query long, vec_id long, score long"
    first = F.col("part") == 0
    found = None

    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width in {len(r.vector) for r in rows}:
            own = [r for r in rows if len(r.vector) == width]
            by_width[width] = np.array([r.vec_id for r in own]), np.array([r.vector for r in own])

        def search(shards: DataFrame, kth: dict[int, int], asked=by_width) -> DataFrame:
            shared = spark.sparkContext.broadcast((asked, kth))

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                asked, kth = shared.value
                for b in batches:
                    for width, data in zip(b[0].to_pylist(), b[1].to_pylist(), strict=True):
                        if width not in asked:
                            continue
                        ids, matrix = asked[width]
                        limits = np.array([kth.get(i, -np.inf) for i in ids.tolist()], float)
                        hits = pickle.loads(data).search(ids, matrix, limits, k)
                        columns = [*zip(*((ids[q], v, s) for q, v, s in hits), strict=True)] or [(), (), ()]
                        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "vec_id", "score"])

            return stored(_best(shards.select("width", "tree").mapInArrow(run, schema), k), "best-vectors")

        start = search(index.where(first), {})
        full = start.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).where(f"n = {k}")
        part = search(index.where(~first), {r.query: r.kth for r in full.collect()})
        both = start.unionByName(part)
        found = both if found is None else found.unionByName(both)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.select(F.col("query").alias("query_id"), rank.alias("rank"), "vec_id", "score")
    return best.where(F.col("rank") <= k)


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest inner products for every hundredth row of ``embeddings``, among all others."""
    return top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
