"""Connected components: of a table of links, and of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.staging import joinable, staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0..n-1 by links a[i] - b[i]."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        before = least.copy()
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        least = least[least]
        if (least == before).all():
            return least


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two columns of comparable ids, one row per link, in any
    direction and repeated at will.  Nodes without links are not returned.
    Every round points neighbours at the smallest node known nearby, which
    turns each component into a star within a few rounds.  No step gathers a
    node's links in one place: minima are combined before the shuffle, and
    joins on a node with very many links can be split.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges, seen = staged(edges, "links"), None
    while True:
        both = joinable(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of a node point to the smallest node around it ...
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... and so do its smaller ones and the node itself.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        rest = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(lowest.select("a", F.col("m").alias("b")).unionAll(rest).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
