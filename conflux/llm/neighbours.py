"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked into a nearest-neighbour graph and
the graph is cut into balanced parts with few links between them.  A small
softmax classifier learns which part a vector's neighbours lie in.  It puts
every vector of the index into one partition and sends a query to its several
most probable ones, where all vectors are compared exactly.  The number of
partitions a query visits is measured on the sample, so that the wanted recall
is reached whatever the shape of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.texts import read_table
from conflux.session import save_and_read

#: Vectors that the partitions are learned from.
SAMPLE = 4096
PARTITIONS = 32
#: Recall that the visited partitions must reach on the sample.
RECALL = 0.97
#: Queries compared in one pass over the index.
QUERY_BLOCK = 16_384
#: Vectors and queries multiplied at once.
TILE = 1024


@dataclass
class Router:
    """Linear softmax over partitions, and how many of the most probable ones a query visits."""

    weights: np.ndarray
    constants: np.ndarray
    visits: int

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights + self.constants


def top_neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` other vectors with the largest inner product, for each vector."""
    out = np.empty((len(vectors), k), dtype=np.int64)
    for start in range(0, len(vectors), TILE):
        scores = vectors[start : start + TILE] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        out[start : start + TILE] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(near: np.ndarray, parts: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Cuts the neighbour graph into parts of equal size by letting vertices move to where their neighbours are.

    In each round the vertices with the strongest preference choose first, and a full part takes no more.
    """
    n = len(near)
    rng = np.random.default_rng(seed)
    part = rng.permutation(n) % parts
    room = -(-n // parts)
    links = np.concatenate([near, np.empty((n, 0), dtype=np.int64)], axis=1)
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), links.shape[1]), part[links.ravel()]), 1)
        np.add.at(votes, (links.ravel(), np.repeat(part, links.shape[1])), 1)
        choices = np.argsort(-votes, axis=1, kind="stable")
        free = np.full(parts, room)
        for v in np.argsort(-votes.max(axis=1), kind="stable"):
            for p in choices[v]:
                if free[p]:
                    part[v] = p
                    free[p] -= 1
                    break
    return part


def learn_router(sample: np.ndarray, k: int, parts: int = PARTITIONS, recall: float = RECALL) -> Router:
    """Learns partitions from sample vectors and measures how many a query must visit."""
    size = sample.shape[1]
    k = min(k, len(sample) - 1)
    parts = min(parts, max(1, len(sample) // 32))
    if k < 1 or parts < 2:
        return Router(np.zeros((size, 1)), np.zeros(1), 1)
    near = top_neighbours(sample, k)
    part = balanced_parts(near, parts)
    target = np.zeros((len(sample), parts))
    np.add.at(target, (np.repeat(np.arange(len(sample)), k), part[near.ravel()]), 1 / k)
    target[np.arange(len(sample)), part] += 1
    target /= target.sum(axis=1, keepdims=True)
    weights, constants = np.zeros((size, parts)), np.zeros(parts)
    scale = np.sqrt((sample**2).sum(axis=1).mean()) or 1.0
    x = sample / scale
    for _ in range(300):
        z = x @ weights + constants
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True) - target
        weights -= 8.0 * (x.T @ error / len(x) + 1e-5 * weights)
        constants -= 1.0 * error.mean(axis=0)
    router = Router(weights / scale, constants, parts)
    odds = router.odds(sample)
    place = np.argsort(np.argsort(-odds, axis=1, kind="stable"), axis=1)
    ranks = np.take_along_axis(place, odds.argmax(axis=1)[near], axis=1)
    reached = [(ranks < visits).mean() for visits in range(1, parts + 1)]
    router.visits = 1 + int(np.argmax(np.array(reached) >= recall))
    return router


class Nearest:
    """The ``k`` best candidates met so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, router: Router, k: int):
        self.ids, self.vectors, self.router, self.k = ids, vectors, router, k
        self.routed = np.zeros((len(ids), router.weights.shape[1]), dtype=bool)
        visited = np.argsort(-router.odds(vectors), axis=1, kind="stable")[:, : router.visits]
        np.put_along_axis(self.routed, visited, True, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.found = np.zeros((3, 0))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares indexed vectors with the queries routed to their partitions."""
        place = self.router.odds(vectors).argmax(axis=1)
        new = []
        for part in np.unique(place):
            own, queries = np.flatnonzero(place == part), np.flatnonzero(self.routed[:, part])
            for start in range(0, len(queries), TILE):
                some = queries[start : start + TILE]
                scores = self.vectors[some] @ vectors[own].T
                # Rounding differs within a matrix product; what is near enough is computed again row by row.
                floor = self.least[some]
                if scores.shape[1] > self.k:
                    floor = np.maximum(floor, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
                q, v = np.nonzero(scores >= (floor - 1e-9 * (1 + np.abs(floor)))[:, None])
                q, v = some[q], own[v]
                other = self.ids[q] != ids[v]
                q, v = q[other], v[other]
                new.append(np.stack([q, ids[v], (self.vectors[q] * vectors[v]).sum(axis=1)]))
        self.found = np.concatenate([self.found, *new], axis=1)
        self.trim()

    def trim(self) -> None:
        q, ids, scores = self.found
        order = np.lexsort((ids, -scores, q))
        q = q[order].astype(np.int64)
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.found = self.found[:, order[rank < self.k]]
        full = rank == self.k - 1
        self.least[q[full]] = scores[order[full]]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def search(
    df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows of ``df`` found for each query.

    Nearness is the inner product; ties go to the smaller id, and a query's own
    id is no candidate.  Rows with a null id, and vectors that are null, empty
    or zero, hold null or non-finite components or differ in length from most,
    take no part.  Ids must be below 2^53.
    """
    spark = df.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    index = usable(df)
    lengths = index.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    size = lengths[0]["n"] if lengths else 1
    of_size = F.size("vector") == size
    # Of equal vectors only those with the k + 1 smallest ids can be among a query's k nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    index = save_and_read(
        index.filter(of_size).withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1),
        "vectors",
    )
    drawn = index.filter("place = 1").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    router = learn_router(np.array([r["vector"] for r in drawn], dtype=np.float64).reshape(-1, size), k)

    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    rows = usable(queries).filter(of_size).toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        ids = np.array([r["id"] for r in block], dtype=np.float64)
        shared = spark.sparkContext.broadcast((ids, np.array([r["vector"] for r in block], dtype=np.float64), router, k))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            nearest = Nearest(*shared.value)
            for batch in batches:
                for start in range(0, batch.num_rows, TILE):
                    part = batch.slice(start, TILE)
                    nearest.add(part.column(0).to_numpy().astype(np.float64), _matrix(part.column(1), size))
            q, ids, scores = nearest.found
            columns = [nearest.ids[q.astype(np.int64)].astype(np.int64), ids.astype(np.int64), scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

        found = found.unionAll(index.select("id", "vector").mapInArrow(run, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (by id), among all."""
    table = read_table(spark, root, "embeddings")
    return search(table, table.filter(F.col("vec_id") % 20 == 0))
