"""Approximate nearest neighbours with learned partitions.

On a sample of the vectors, the graph of nearest neighbours is cut into parts
of equal size that keep neighbours together, and a small classifier learns
which part a vector belongs to.  Every vector is indexed under its most
probable part; a query is sent to several, and compared there in full.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.staging import staged
from tickerlens.llm.vectors import directions, lengths, matrix, usable

#: Vectors that the partitions are learned from, at most.
SAMPLE = 8192
#: Vectors wanted in a part; there are at most SAMPLE / 32 parts.
PART = 1000
GRAPH = 10
#: A query is sent to parts until they hold this much probability, and to so many at least.
MASS, LEAST = 0.98, 3
#: Rows of one comparison; a larger part is split among tasks.
BLOCK = 16_384


@dataclass
class Router:
    """A linear classifier from vectors to parts."""

    weights: np.ndarray
    constants: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = directions(x) @ self.weights + self.constants
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _halve(x: np.ndarray, rows: np.ndarray, levels: int) -> list[np.ndarray]:
    """Cut rows in half along their main direction, again and again."""
    if not levels:
        return [rows]
    some = x[rows] - x[rows].mean(axis=0)
    along = some @ np.linalg.eigh(some.T @ some)[1][:, -1]
    order, half = rows[np.argsort(along, kind="stable")], len(rows) // 2
    return _halve(x, order[:half], levels - 1) + _halve(x, order[half:], levels - 1)


def balanced_parts(x: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Part of each row so that neighbours (``near``) meet and parts stay even.

    ``parts`` is a power of two.  Rows move to the part that holds most of their
    neighbours, those with most to gain first, as long as it has room.
    """
    part = np.zeros(len(x), np.int64)
    for k, rows in enumerate(_halve(x, np.arange(len(x)), int(np.log2(parts)))):
        part[rows] = k
    room = int(np.ceil(1.1 * len(x) / parts))
    held = np.bincount(part, minlength=parts)
    rows = np.arange(len(x))
    for _ in range(20):
        votes = np.zeros((len(x), parts), np.int32)
        np.add.at(votes, (np.repeat(rows, near.shape[1]), part[near].ravel()), 1)
        to = votes.argmax(axis=1)
        gain = votes[rows, to] - votes[rows, part]
        moved = 0
        for r in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if held[to[r]] < room:
                held[part[r]] -= 1
                held[to[r]] += 1
                part[r] = to[r]
                moved += 1
        if not moved:
            break
    return part


def learn(x: np.ndarray, parts: int) -> Router:
    """Partition the neighbour graph of the sample ``x`` and fit the classifier."""
    if parts < 2 or len(x) <= GRAPH:
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1))
    near = np.empty((len(x), GRAPH), np.int64)
    for k in range(0, len(x), 1024):
        products = x[k : k + 1024] @ x.T
        products[np.arange(len(products)), np.arange(k, k + len(products))] = -np.inf
        near[k : k + 1024] = np.argpartition(-products, GRAPH, axis=1)[:, :GRAPH]
    part = balanced_parts(x, near, parts)
    # Soft labels: where a vector and its neighbours are.
    wanted = np.zeros((len(x), parts))
    rows = np.repeat(np.arange(len(x)), GRAPH + 1)
    np.add.at(wanted, (rows, np.concatenate([part[:, None], part[near]], axis=1).ravel()), 1 / (GRAPH + 1))
    unit = directions(x)
    router = Router(np.zeros((x.shape[1], parts)), np.zeros(parts))
    speed, pull = np.zeros_like(router.weights), np.zeros(parts)
    for _ in range(300):
        error = router.probabilities(unit) - wanted
        speed = 0.9 * speed - 20 * (unit.T @ error) / len(x)
        pull = 0.9 * pull - error.mean(axis=0)
        router.weights += speed
        router.constants += pull
    return router


def _nearest(good: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``nearest`` for vectors and queries that all have the same length."""
    same = Window.partitionBy(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).orderBy("vec_id")
    # Of equal vectors only the first k + 1 can ever be among a query's nearest.
    base = good.withColumn("n", F.row_number().over(same)).where(f"n <= {k + 1}").drop("n")
    base = staged(base, "vectors")
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    x = matrix(sample["embedding"])
    parts = 1 << int(np.clip(np.round(np.log2(max(base.count(), 1) / PART)), 0, np.log2(SAMPLE / 32)))
    router = learn(x, parts) if len(x) else Router(np.zeros((1, 1)), np.zeros(1))

    def route(several: bool):
        def run(batches):
            for batch in batches:
                v = matrix(batch.column(1))
                if not len(v):
                    continue
                p = router.probabilities(v)
                order = np.argsort(-p, axis=1, kind="stable")
                n = np.ones(len(v), np.int64)
                if several:
                    held = np.cumsum(np.take_along_axis(p, order, axis=1), axis=1)
                    n = np.minimum(np.maximum((held < MASS).sum(axis=1) + 1, LEAST), p.shape[1])
                rows = np.repeat(np.arange(len(v)), n)
                nth = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
                taken = batch.take(pa.array(rows))
                part, nth = pa.array(order[rows, nth], pa.int32()), pa.array(nth, pa.int32())
                yield pa.RecordBatch.from_arrays([*taken.columns, part, nth], ["vec_id", "embedding", "part", "nth"])

        return run

    schema = "vec_id long, embedding array<double>, part int, nth int"
    indexed = staged(base.select("vec_id", "embedding").mapInArrow(route(False), schema), "indexed")
    sent = staged(asked.select("vec_id", "embedding").mapInArrow(route(True), schema), "queries")

    def blocks(table: DataFrame) -> dict[int, int]:
        return {r["part"]: -(-r["count"] // BLOCK) for r in table.groupBy("part").count().collect()}

    def deal(table: DataFrame, count: DataFrame, own: str, other: str) -> DataFrame:
        """Give each row its block, and a copy for each block it is compared with."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[0])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])
        return table.join(F.broadcast(count), "part").select("vec_id", "embedding", "least", "part", mine, every)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ids) and len(query_ids):
            v, q, least = matrix(left["embedding"]), matrix(right["embedding"]), right["least"].to_numpy()
            for i in range(0, len(q), 512):
                products = q[i : i + 512] @ v.T
                some = min(len(ids), k + 1)
                border = np.partition(products, len(ids) - some, axis=1)[:, len(ids) - some]
                # Products of a whole block are rounded otherwise than single ones, which decide.
                border = np.maximum(border, least[i : i + 512])
                a, b = np.nonzero(products >= (border - 1e-9 * np.abs(border))[:, None])
                a += i
                score = np.einsum("ij,ij->i", q[a], v[b])
                order = np.lexsort((ids[b], -score, a))
                order = order[(ids[b[order]] != query_ids[a[order]]) & (score[order] >= least[a[order]])]
                nth = np.arange(len(order)) - np.searchsorted(a[order], a[order])
                order = order[nth < k]
                out.append((query_ids[a[order]], ids[b[order]], score[order]))
        found = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found, strict=True)))

    rows = blocks(indexed)

    def search(some: DataFrame) -> DataFrame:
        columns = blocks(some)
        sizes = [(p, rows.get(p, 1), columns.get(p, 1)) for p in range(parts)]
        count = good.sparkSession.createDataFrame(sizes, "part int, rows int, columns int")
        left = deal(indexed.withColumn("least", F.lit(0.0)), count, "rows", "columns").groupBy("part", "r", "c")
        right = deal(some, count, "columns", "rows").groupBy("part", "r", "c")
        return left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    # The likeliest part comes first, so that others return only what is no worse than its k-th row.
    anything = F.lit(float("-inf"))
    first = staged(best(search(sent.where("nth = 0").withColumn("least", anything))), "nearest")
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = sent.where("nth > 0").join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", anything))
    return best(first.drop("rank").unionAll(search(staged(others, "queries"))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``vec_id`` (unique) and ``embedding``; a query's own id is
    no candidate.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, computed in double precision; ties go to the smaller ``vec_id``.
    A query is compared with vectors of its own length.
    Neighbours in parts that a query is not sent to are missed.  Vectors that
    cannot be compared (see ``vectors.usable``) take no part.
    """
    good, asked = usable(vectors), usable(queries)
    size = F.size("embedding")
    return reduce(DataFrame.union, [_nearest(good.where(size == n), asked.where(size == n), k) for n in lengths(good)])
