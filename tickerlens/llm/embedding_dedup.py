"""Near-duplicate vectors: all pairs by cosine, leading principal components first.

Turned to its principal components, a vector has most of its length in the
first few.  The product over those, plus the product of the lengths of the two
rests, is an upper bound of the cosine.  Tiles of vectors are compared by that
bound alone; only pairs that can reach the threshold are computed in full.

Equal vectors are merged first and count as many.  The rest is dealt into
blocks at random, so blocks are even whatever the data, and each pair of blocks
is a task that returns at most one count and one link per vector, however many
pairs it finds.  Work grows with the square of the number of distinct vectors.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.components import connected_components, local_components
from tickerlens.llm.staging import staged
from tickerlens.llm.vectors import directions, lengths, matrix, usable

#: Share of the vectors' squared length that the leading components hold.
LEADING = 0.8
BLOCK = 8192
TILE = 2048


def principal_components(distinct: DataFrame) -> tuple[np.ndarray, int]:
    """Rotation to the principal components of the unit vectors, and how many lead."""

    def products(batches):
        total = 0
        for batch in batches:
            x = matrix(batch.column(0))
            if len(x):
                x = directions(x)
                total = total + x.T @ x
        if not np.isscalar(total):
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells)), pa.int32()), pa.array(cells)], ["cell", "v"])

    summed = distinct.select("embedding").mapInArrow(products, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    cells = summed.orderBy("cell").toPandas()["v"].to_numpy()
    n = int(np.sqrt(len(cells)))
    values, axes = np.linalg.eigh(cells.reshape(n, n))
    held = np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    return axes[:, ::-1], int(np.searchsorted(held, LEADING)) + 1


def _compare(x, y, threshold, axes, leading, same):
    """Pairs (row of x, row of y) with a cosine of the threshold or more."""

    def turned(v):
        unit = directions(v)
        t = unit @ axes
        rest = np.linalg.norm(t[:, leading:], axis=1)
        return unit, np.concatenate([t[:, :leading], rest[:, None]], axis=1).astype(np.float32)

    (ux, tx), (uy, ty) = turned(x), turned(y)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i in range(0, len(x), TILE):
        for j in range(i if same else 0, len(y), TILE):
            # 1e-5 covers the rounding of single precision.
            at = np.flatnonzero(tx[i : i + TILE] @ ty[j : j + TILE].T >= threshold - 1e-5)
            width = min(TILE, len(y) - j)
            a, b = at // width + i, at % width + j
            if same:
                a, b = a[a < b], b[a < b]
            for k in range(0, len(a), TILE * 64):
                p, q = a[k : k + TILE * 64], b[k : k + TILE * 64]
                near = np.einsum("ij,ij->i", ux[p], uy[q]) >= threshold
                found.append((p[near], q[near]))
    return tuple(np.concatenate(v) for v in zip(*found, strict=True))


def _linked(good: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of vectors that all have the same length."""
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    distinct = staged(
        good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("*", *same),
        "vectors",
    )
    axes, leading = principal_components(distinct)
    blocks = max(1, -(-distinct.count() // BLOCK))

    def links(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = (v.as_py() for v in key)
        x, ids, copies = matrix(table["embedding"]), table["id"].to_numpy(), table["copies"].to_numpy()
        block = table["block"].to_numpy()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = _compare(x[one], x[other], threshold, axes, leading, low == high)
        i, j = one[i], other[j]
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = local_components(len(ids), i, j)
        some = np.flatnonzero(n)
        return pa.table({"id": ids[some], "to": ids[root[some]], "n": n[some].astype(np.int64)})

    block = F.pmod(F.col("h1"), F.lit(blocks)).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda k: F.struct(
        F.least("block", k).alias("low"), F.greatest("block", k).alias("high"))))
    found = staged(
        distinct.select("id", "copies", "embedding", block.alias("block"))
        .select("*", pairs.alias("pair"))
        .groupBy("pair.low", "pair.high")
        .applyInArrow(links, "id long, to long, n long"),
        "vector-links",
    )
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    merged = connected_components(found.select("id", "to")).withColumnRenamed("node", "id")
    classes = (
        distinct.select("id", "copies", "h1", "h2")
        .join(counts, "id", "left")
        .join(merged, "id", "left")
        .select(
            "h1",
            "h2",
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return good.select("vec_id", *same).join(classes, ["h1", "h2"]).select("vec_id", "n_links", "component_id")


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more; one row per row of ``vectors``.

    Returns ``vec_id``; ``n_links``, the other vectors linked directly;
    ``component_id``, the smallest ``vec_id`` reachable by links; and ``kept``,
    whether that is the vector itself.  Vectors without a direction (see
    ``vectors.usable``) have no links, and there are none between vectors of
    different lengths.  ``vec_id`` must be unique.
    """
    good = usable(vectors)
    spaces = [_linked(good.where(F.size("embedding") == n), threshold) for n in lengths(good)]
    member = reduce(DataFrame.union, spaces)
    return (
        vectors.select("vec_id")
        .join(member, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
