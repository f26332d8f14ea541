"""Nearest neighbours by cosine, through vantage-point trees.

Vectors are dealt into shards of bounded size.  Each shard builds its tree once
and all queries stream past it.  A node of the tree keeps a vantage point and splits the other vectors into a near and a far
half, with the range of distances in each.  By the triangle inequality a half
cannot hold anything closer than a query's distance to its range, so halves
beyond the best found so far are skipped.  ``relaxation`` multiplies that
bound: at 1 the search is exact, above 1 it skips more and may miss some.

Distances are taken between vectors of length 1, where they fall in the same
order as cosines rise.  The trees choose candidates with a small margin for
rounding; the returned cosines are computed from the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrostar.llm.tables import read_table

VECTORS_PER_SHARD = 8_192
_LEAF = 128
# Room for rounding in squared distances of unit vectors.
_MARGIN = 1e-9

FOUND_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class VantagePointTree:
    """A tree over the rows of ``points``, float64 vectors of length 1."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.points = points
        self._random = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= _LEAF:
            return (rows,)
        vantage = self.points[self._random.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        halves = []
        for half in np.array_split(order, 2):
            halves.append((distance[half[0]], distance[half[-1]], self._build(rows[half])))
        return vantage, halves

    def search(self, queries: np.ndarray, k: int, relaxation: float = 1.0) -> list[np.ndarray]:
        """For each query the rows that can be among its ``k`` nearest, ties
        and rounding included."""
        worst = np.full(len(queries), np.inf)
        kept: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(queries)

        def leaf(rows: np.ndarray, active: np.ndarray) -> None:
            squares = np.maximum(2 - 2 * queries[active] @ self.points[rows].T, 0)
            for q, row in zip(active.tolist(), squares):
                near = np.flatnonzero(row <= worst[q])
                if len(near):
                    found = np.concatenate([kept[q][0], rows[near]])
                    square = np.concatenate([kept[q][1], row[near]])
                    if len(found) > k:
                        worst[q] = np.partition(square, k - 1)[k - 1] + _MARGIN
                        close = square <= worst[q]
                        found, square = found[close], square[close]
                    kept[q] = found, square

        def visit(node: tuple, active: np.ndarray) -> None:
            if len(node) == 1:
                leaf(node[0], active)
                return
            vantage, halves = node
            distance = np.linalg.norm(queries[active] - vantage, axis=1)
            bounds = [np.maximum(np.maximum(low - distance, distance - high), 0) for low, high, _ in halves]
            first = bounds[0] <= bounds[1]
            # Each query goes to its closer half first.
            for half, mine in ((0, first), (1, ~first), (1, first), (0, ~first)):
                open_ = mine & (np.square(bounds[half] * relaxation) <= worst[active] + _MARGIN)
                if open_.any():
                    visit(halves[half][2], active[open_])

        if len(queries) and len(self.points):
            visit(self.root, np.arange(len(queries)))
        return [rows for rows, _ in kept]


class _Shard:
    """The vectors of one shard, one tree for each length of vector."""

    def __init__(self, ids: list[np.ndarray], vectors: list[list[np.ndarray]]):
        self.parts = {}
        by_size: dict[int, dict[int, np.ndarray]] = {}
        for i, vector in zip(np.concatenate(ids).tolist(), (v for part in vectors for v in part)):
            known = by_size.setdefault(len(vector), {})
            # Of different vectors under one id, the smallest counts.
            if i not in known or vector.tolist() < known[i].tolist():
                known[i] = vector
        for size, known in by_size.items():
            raw = np.stack(list(known.values())).astype(np.float64)
            length = np.sqrt((raw * raw).sum(axis=1))
            self.parts[size] = np.array(list(known)), raw, length, VantagePointTree(raw / length[:, None])

    def nearest(self, query_ids: np.ndarray, vectors: list[np.ndarray], k: int, relaxation: float) -> Iterator[pa.RecordBatch]:
        sizes = np.array(list(map(len, vectors)))
        for size in set(sizes.tolist()) & set(self.parts):
            ids, raw, length, tree = self.parts[size]
            some = np.flatnonzero(sizes == size)
            asked = np.stack([vectors[q] for q in some]).astype(np.float64)
            asked_length = np.sqrt((asked * asked).sum(axis=1))
            out = []
            # One more than asked for, as a query's own vector is no answer.
            for q, rows in enumerate(tree.search(asked / asked_length[:, None], k + 1, relaxation)):
                rows = rows[ids[rows] != query_ids[some[q]]]
                score = (raw[rows] * asked[q]).sum(axis=1) / (length[rows] * asked_length[q])
                best = np.lexsort((ids[rows], -score))[:k]
                out.append((np.full(len(best), query_ids[some[q]]), ids[rows[best]], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def _search_shards(k: int, relaxation: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its vectors before the queries."""
        current, shard, ids, vectors = None, None, [], []
        for batch in batches:
            keys, asked = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asked[1:] != asked[:-1])) + 1
            edges = [0, *cuts.tolist(), len(batch)]
            for i, j in zip(edges, edges[1:]):
                if i == j:
                    continue
                if keys[i] != current:
                    current, shard, ids, vectors = keys[i], None, [], []
                part = batch.slice(i, j - i)
                column = part.column(3)
                values = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])
                if not asked[i]:
                    ids.append(part.column(2).to_numpy())
                    vectors.append(values)
                elif ids:
                    shard = shard or _Shard(ids, vectors)
                    yield from shard.nearest(part.column(2).to_numpy(), values, k, relaxation)

    return run


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that have a direction: no null,
    empty or zero vector and none with a null or non-finite component."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, *, relaxation: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine.  Ties go to the smaller ``vec_id``; a row with the query's own id
    is no answer; fewer candidates give fewer rows.  Rows without a direction
    (see ``usable_vectors``) or id take no part, and vectors of different
    length are not compared.  Rows with the same id count as one vector, the
    smallest where they differ.  A task holds the vectors of one shard.
    """
    found = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-found.count() // VECTORS_PER_SHARD))
    own = found.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asked"), "vec_id", "vector")
    every = asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), F.lit(True).alias("asked"), "vec_id", "vector")
    best = (own.unionByName(every).repartition(shards, "shard").sortWithinPartitions("shard", "asked")
            .mapInArrow(_search_shards(k, relaxation), FOUND_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows to every fiftieth row of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
