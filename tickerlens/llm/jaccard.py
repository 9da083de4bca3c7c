"""Documents that share most of their word sequences: an exact similarity join.

A document's set holds its distinct five-word shingles, as 64-bit hashes.  Two
documents link when their sets' intersection is at least 80% of their union.

1. Equal sets are merged.
2. A document that links with any other shares at least 80% of its shingles
   with it.  So shingles that only one set holds rule out most documents: first
   counted in a quarter of the hash range, then, for those left, in all of it.
3. Documents that share one of their lowest hashes are gathered into groups;
   links never leave a group.  A large group is cut into blocks by set size,
   and only blocks of compatible sizes are compared.
4. In a block, an index lists each shingle's sets in order of size.  Parts of
   the lists with sets too small or too large are skipped, and the overlaps of
   a set are derived from those of a very similar one by the shingles in which
   the two differ.
5. Links are reduced to one per document before they leave a task, then joined
   into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words
from tickerlens.llm.components import connected_components
from tickerlens.llm.staging import attach, joinable, staged

WORDS = 5
#: Least intersection as a percentage of the union.
PERCENT = 80
#: Part of the hash range in which unshared shingles are counted first.
FIRST_LOOK = 0.25
#: Sets of one block.
BLOCK = 2000
#: Set sizes of one class differ by less than this factor, so linked sets are in the same or adjacent classes.
CLASS_RATIO = 100 / PERCENT


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z count as lower case.  A text of fewer than five words is one shingle;
    one without words, or null, has none.
    """
    found = words.split(pc.ascii_lower(texts))
    if not len(found.codes):
        yield from (np.empty(0, np.uint64) for _ in range(len(texts)))
        return
    w = pd.util.hash_array(found.distinct.to_numpy(zero_copy_only=False), categorize=False)[found.codes]
    padded = np.concatenate([w, np.zeros(WORDS - 1, np.uint64)])
    rolled = np.zeros(len(w), np.uint64)
    for k in range(WORDS):
        rolled = _mixed(rolled + padded[k : k + len(w)])
    for a, b in zip(found.starts[:-1], found.starts[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(rolled[a : b - WORDS + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = _mixed(short + w[k])
            yield short
        else:
            yield np.empty(0, np.uint64)


def sets_table(docs: DataFrame, share: float) -> DataFrame:
    """Per document: ``n_shingles``, a hash ``same`` of its set, and the hashes in the lowest ``share`` of the range."""
    cutoff = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.portions(batches, "text"):
            n, same, held = [], [], []
            for s in shingle_sets(batch.column(1)):
                n.append(len(s))
                same.append(_mixed(np.array([np.add.reduce(_mixed(s)) + np.uint64(len(s))], np.uint64))[0] if len(s) else 0)
                held.append(s[: np.searchsorted(s, cutoff, side="right")])
            ends = np.concatenate([[0], np.cumsum([len(x) for x in held])]).astype(np.int32)
            flat = np.concatenate([*held, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(same, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "same", "hashes"],
            )

    schema = "doc_id long, n_shingles long, same long, hashes array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _least_shared(n: str):
    """Shingles that a set of ``n`` shares with any set it links with, at least."""
    return F.ceil(F.col(n) * PERCENT / 100)


def with_partners(sets: DataFrame) -> DataFrame:
    """Distinct sets that may link with another, judged by the hashes at hand.

    Returns ``same``, ``n_shingles`` and ``doc_id``, the smallest document with
    that set.  Of m hashes at hand, a set with a partner has at most n minus its
    least shared number that no other set holds.
    """
    classes = staged(
        sets.where("n_shingles > 0")
        .groupBy("same", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max(F.size("hashes")).alias("m")),
        "classes",
    )
    each = sets.select("same", F.explode("hashes").alias("h"))
    shared = each.groupBy("h").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a < b").select("h")
    hits = each.join(shared, "h", "left_semi").groupBy("same").agg(F.count("*").alias("hits"))
    # Every copy of a set adds the same hits.
    enough = F.coalesce("hits", F.lit(0)) >= F.col("copies") * (F.col("m") - F.col("n_shingles") + _least_shared("n_shingles"))
    return classes.join(hits, "same", "left").where(enough).select("same", "n_shingles", "doc_id")


def _blocks(sets: DataFrame) -> DataFrame:
    """Add ``group``, ``low`` and ``high``: one row for each comparison a set takes part in."""
    # Sets that link share one of the hashes that are lowest in each.
    first = F.slice("hashes", F.lit(1), (F.col("n_shingles") - _least_shared("n_shingles") + 1).cast("int"))
    each = sets.select("doc_id", F.explode(first).alias("h"))
    lowest = each.groupBy("h").agg(F.min("doc_id").alias("to"), F.max("doc_id").alias("last")).where("to < last")
    groups = joinable(connected_components(each.join(lowest.select("h", "to"), "h").select("doc_id", "to").distinct()))
    narrow = staged(
        sets.select("doc_id", "n_shingles").join(groups.withColumnsRenamed({"node": "doc_id", "component": "group"}), "doc_id"),
        "groups",
    )
    size_class = F.floor(F.log(F.col("n_shingles").cast("double")) / np.log(CLASS_RATIO)).cast("int")
    classes = narrow.groupBy("group", size_class.alias("c")).count()
    plan = classes.groupBy("group").agg(
        F.sum("count").alias("n"),
        F.collect_list(F.struct("c", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))).alias("classes"),
    )
    whole = F.array(F.struct(F.lit(0).alias("c"), F.lit(1).alias("parts")))
    small = F.col("n") <= BLOCK
    plan = staged(plan.select("group", small.alias("small"), F.when(small, whole).otherwise(F.col("classes")).alias("classes")), "plan")
    own = F.when(F.col("small"), 0).otherwise(size_class)
    dealt = attach(narrow, plan, ["group"]).withColumn("c", own)
    parts = F.filter("classes", lambda x: x["c"] == F.col("c"))[0]["parts"]
    dealt = dealt.withColumn("block", F.col("c") * 1_000_000 + F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    near = F.filter("classes", lambda x: F.abs(x["c"] - F.col("c")) <= 1)
    others = F.flatten(F.transform(near, lambda x: F.transform(F.sequence(F.lit(0), x["parts"] - 1), lambda k: x["c"] * 1_000_000 + k)))
    pairs = dealt.select("doc_id", "group", "block", F.explode(others).alias("other"))
    pairs = staged(pairs.select("doc_id", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")), "pairs")
    return attach(sets, pairs, ["doc_id"])


def overlaps(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Link sets of ``one`` with sets of ``other``; returns each set's component.

    ``sets`` are in order of size; ``one`` and ``other`` flag the two sides,
    which may be the same.
    """
    sizes = np.array([len(s) for s in sets])
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    # The index: for each shingle, the sets of the other side by size.
    entries = np.sort(codes[other[owner]] * np.int64(n) + owner[other[owner]])
    listed = entries % n
    ends = np.cumsum(sizes)
    coded = [np.sort(codes[e - s : e]) for s, e in zip(sizes, ends, strict=True)]

    def count(shingles: np.ndarray, first: int, last: int) -> np.ndarray:
        """How many of the shingles each set from ``first`` up to ``last`` holds."""
        a = np.searchsorted(entries, shingles * np.int64(n) + first)
        b = np.searchsorted(entries, shingles * np.int64(n) + last)
        places = words.spread(a, b - a, np.arange(len(a)))
        return np.bincount(listed[places] - first, minlength=last - first)

    root = np.arange(n)
    relative, held, first, last = None, None, 0, 0
    # Similar sets tend to have the same lowest hash, and so follow one another.
    for x in sorted(np.flatnonzero(one), key=lambda k: (sets[k][0], k)):
        low = int(np.searchsorted(sizes * 100, sizes[x] * PERCENT))
        high = int(np.searchsorted(sizes * PERCENT, sizes[x] * 100, side="right"))
        derived = False
        if relative is not None and first <= low and high <= last:
            gone = np.setdiff1d(coded[relative], coded[x], assume_unique=True)
            new = np.setdiff1d(coded[x], coded[relative], assume_unique=True)
            derived = len(gone) + len(new) < sizes[x] // 2
            if derived:
                held = held + count(new, first, last) - count(gone, first, last)
        if not derived:
            # Some room on either side, so that the next set can use the counts.
            first, last = max(0, low - n // 20), min(n, high + n // 20)
            held = count(coded[x], first, last)
        relative = x
        union = sizes[first:last] + sizes[x] - held
        linked = root[first + np.flatnonzero(held * 100 >= PERCENT * union)]
        if (linked != root[x]).any():
            merged = np.zeros(n, bool)
            merged[linked] = merged[root[x]] = True
            root[merged[root]] = np.flatnonzero(merged)[0]
    return root


def similar_documents(docs: DataFrame) -> DataFrame:
    """Components of documents whose shingle sets are alike; one row per row of ``docs``.

    ``docs`` has ``doc_id`` (unique) and ``text``.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links, the document itself included.  Null and blank texts link with nothing.
    """
    sets = staged(sets_table(docs, FIRST_LOOK), "sets")
    maybe = staged(with_partners(sets).select("doc_id"), "maybe")
    full = staged(sets_table(attach(docs.select("doc_id", "text"), maybe, ["doc_id"]), 1.0), "full-sets")
    left = staged(with_partners(full).select("doc_id"), "maybe")

    def link(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("n_shingles", "ascending"), ("doc_id", "ascending")]))
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        lists = table["hashes"].combine_chunks()
        flat, ends = lists.flatten().to_numpy(), np.cumsum(table["n_shingles"].to_numpy())
        held = [flat[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)]
        root = overlaps(held, block == table["low"][0].as_py(), block == table["high"][0].as_py())
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    compared = _blocks(attach(full.select("doc_id", "n_shingles", "hashes"), left, ["doc_id"]))
    links = compared.groupBy("group", "low", "high").applyInArrow(link, "a long, b long")
    merged = joinable(staged(connected_components(links), "components"))
    classes = sets.where("n_shingles > 0").groupBy("same", "n_shingles").agg(F.min("doc_id").alias("node"))
    classes = classes.join(merged, "node", "left").select("same", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (
        sets.select("doc_id", "n_shingles", "same")
        .join(classes, ["same", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
