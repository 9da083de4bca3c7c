"""Mix sources to target weights: a min-cost flow over membership patterns.

Documents may belong to several sources.  They are counted by the set of
sources they belong to; words then flow from these patterns to the sources'
quotas at the least cost, where each further pass over a pattern costs more
than the one before.  Within a pattern, documents stand in a seeded order on an
imagined tape that runs through them up to three times; the flow says how much
of the tape is taken.  Where a long document crosses the end of the flow, the
tape is laid again over those that fit into what is left.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.staging import attach, staged

#: Cost of a word in the first, second and third pass over its document.
PASS_COSTS = (0, 1, 3)
#: Candidates per size class and pattern for closing the last gap.
FILLERS = 4


def targets(sizes: dict, weights: list[float], most: float = len(PASS_COSTS)) -> dict:
    """Words wanted of each source: shares of all words by weight.

    Sources are ordered by code point, null last, and take the weights in turn.
    No source goes beyond ``most`` times its size; what is left over is shared
    among the others by weight again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    out, free, rest = {}, list(order), float(sum(sizes.values()))
    while free:
        unit = rest / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > most * sizes[s]]
        if not full:
            out |= {s: weight[s] * unit for s in free}
            break
        out |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(out[s] for s in full)
        free = [s for s in free if s not in out]
    return out


@dataclass
class _Arc:
    to: int
    room: int
    cost: int
    back: int


def flow(patterns: dict[tuple, int], quotas: dict) -> dict[tuple, dict]:
    """Words each source takes from each pattern, at the least repetition cost.

    ``patterns`` maps sets of sources (tuples) to words.  Sources that no chain of
    shared patterns connects are solved apart.
    """
    part_of: dict = {}
    for p in patterns:
        joined = sorted({id(part_of[s]): part_of[s] for s in p if s in part_of}.values(), key=len)
        part = joined.pop() if joined else []
        for q in [p, *chain(*joined)]:
            part.append(q)
            part_of |= dict.fromkeys(q, part)
    out = {}
    for part in {id(part): part for part in part_of.values()}.values():
        out |= _cheapest({p: patterns[p] for p in part}, {s: quotas[s] for p in part for s in p})
    return out


def _cheapest(patterns: dict[tuple, int], quotas: dict) -> dict[tuple, dict]:
    """The flow among connected sources, by successive cheapest paths."""
    names = [*patterns, *quotas]
    at = {("p", p): k + 2 for k, p in enumerate(patterns)} | {("s", s): k + 2 + len(patterns) for k, s in enumerate(quotas)}
    graph: list[list[_Arc]] = [[] for _ in range(len(names) + 2)]

    def link(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append(_Arc(b, room, cost, len(graph[b])))
        graph[b].append(_Arc(a, 0, -cost, len(graph[a]) - 1))

    for p, n in patterns.items():
        for cost in PASS_COSTS:
            link(0, at["p", p], n, cost)
        for s in p:
            link(at["p", p], at["s", s], n * len(PASS_COSTS), 0)
    for s, quota in quotas.items():
        link(at["s", s], 1, round(quota), 0)
    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            a = queue.popleft()
            for k, arc in enumerate(graph[a]):
                if arc.room and cost[a] + arc.cost < cost.get(arc.to, float("inf")):
                    cost[arc.to], via[arc.to] = cost[a] + arc.cost, (a, k)
                    queue.append(arc.to)
        if 1 not in cost:
            break
        path, b = [], 1
        while b:
            path.append(graph[via[b][0]][via[b][1]])
            b = via[b][0]
        room = min(arc.room for arc in path)
        for arc in path:
            arc.room -= room
            graph[arc.to][arc.back].room += room
    source = {k: s for (kind, s), k in at.items() if kind == "s"}
    return {
        p: {source[a.to]: graph[a.to][a.back].room for a in graph[at["p", p]] if a.to in source and graph[a.to][a.back].room}
        for p in patterns
    }


def mix(docs: DataFrame, weights: list[float], seed: int = 0) -> tuple[DataFrame, dict, dict]:
    """Choose how often each document is taken; one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``size`` (null counts as 0) and ``sources``, an
    array of names; a null name is a source of its own, and a null or empty
    array is that source.  Returns the rows with ``copies`` (0 to 3), the words
    of each source, and its target.  Whole documents are taken; what is missing
    at the end of a pattern's tape is made up with other documents that fit.
    Reruns give the same choice.  The driver receives one row per pattern.
    """
    own = F.array_sort(F.array_distinct("sources"))
    sources = F.when(F.size("sources") > 0, own).otherwise(F.array(F.lit(None).cast("string")))
    rows = staged(
        docs.select(
            "doc_id",
            F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
            sources.alias("sources"),
            F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        ),
        "mix",
    )
    found = rows.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    patterns = {tuple(r["sources"]): r["words"] for r in found}
    sizes: dict = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    quotas = targets(sizes, weights)
    taken = {p: sum(to.values()) for p, to in flow(patterns, quotas).items()}
    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(list(p), n, taken[p]) for p, n in patterns.items()], "sources array<string>, words long, taken long"
    )
    slices = max(1, round(sum(r["n"] for r in found) ** 0.5))
    part = F.pmod(F.shiftright("place", 20), F.lit(slices)).alias("part")
    taped = _laid(rows.select("*", part, F.lit(0).alias("copies"), F.col("size").alias("width"))).drop("copies")
    # A copy is taken if all of it lies before the end of the flow.
    copies = sum(
        ((F.col("size") > 0) & (F.col("end") + k * F.col("words") <= F.col("taken"))).cast("int") for k in range(len(PASS_COSTS))
    )
    kept = ["doc_id", "size", "sources", "place", "part", "taken"]
    chosen = staged(attach(taped, staged(plan, "mix-plan"), ["sources"]).select(*kept, copies.alias("copies")), "mixed")
    gaps, before = _gaps(chosen), {}
    while wide := [(list(p), gap) for p, (gap, usual) in gaps.items() if gap >= usual and gap != before.get(p)]:
        before = {p: gap for p, (gap, _) in gaps.items()}
        left = staged(spark.createDataFrame(wide, "sources array<string>, gap long"), "mix-gaps")
        chosen = staged(_taken_again(attach(chosen, left, ["sources"], "left")).select(*kept, "copies"), "mixed")
        gaps = _gaps(chosen)
    more = spark.createDataFrame(_fill(chosen, {p: gap for p, (gap, _) in gaps.items()}), "doc_id long, more int")
    more = staged(more, "mix-fill")
    out = attach(chosen, more, ["doc_id"], "left").select(
        "doc_id", "size", "sources", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )
    return out, sizes, quotas


def _laid(rows: DataFrame) -> DataFrame:
    """Add ``end``, the place on its pattern's tape where each row's ``width`` ends.

    Rows with fewer ``copies`` come first, then the seeded order counts.  Sums are
    made over even slices of that order, then within each.
    """
    keys = ["sources", "copies", "part"]
    before = Window.partitionBy("sources").orderBy("copies", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("width").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy(*keys).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("end", F.sum("width").over(within)).join(starts, keys).withColumn("end", F.col("first") + F.col("end"))


def _taken_again(rows: DataFrame) -> DataFrame:
    """Take documents that fit into their pattern's ``gap`` once more, as far as it reaches."""
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("copies") < len(PASS_COSTS))
    laid = _laid(rows.withColumn("width", F.when(fits, F.col("size")).otherwise(0)))
    more = (F.col("width") > 0) & (F.col("end") <= F.col("gap"))
    return laid.withColumn("copies", F.col("copies") + F.when(more, 1).otherwise(0))


def _gaps(chosen: DataFrame) -> dict[tuple, tuple[int, int]]:
    """Words that each pattern lacks of its flow, and the median size of its documents."""
    gap = F.max("taken") - F.sum(F.col("size") * F.col("copies"))
    usual = F.percentile_approx(F.when(F.col("size") > 0, F.col("size")), 0.5)
    found = chosen.groupBy("sources").agg(gap.alias("gap"), F.coalesce(usual, F.lit(1)).alias("usual")).collect()
    return {tuple(r["sources"]): (r["gap"], r["usual"]) for r in found}


def _fill(chosen: DataFrame, gaps: dict[tuple, int]) -> list[tuple[int, int]]:
    """Documents to take once more so that each pattern comes closest to its flow."""
    size_class = F.floor(F.log2("size"))
    spare = (
        chosen.where((F.col("size") > 0) & (F.col("copies") < len(PASS_COSTS)))
        .groupBy("sources", size_class.alias("c"), F.pmod("place", F.lit(FILLERS)).alias("k"))
        .agg(F.min(F.struct("copies", "place", "doc_id", "size")).alias("d"))
        .collect()
    )
    out = []
    for r in sorted(spare, key=lambda r: (-r["d"]["size"], r["d"]["doc_id"])):
        p = tuple(r["sources"])
        if r["d"]["size"] <= gaps[p]:
            gaps[p] -= r["d"]["size"]
            out.append((r["d"]["doc_id"], 1))
    return out


def repeated(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs``, each as often as ``chosen`` (doc_id, copies) takes it."""
    some = staged(chosen.where("copies > 0").select("doc_id", "copies"), "copies")
    held = attach(docs, some, ["doc_id"])
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
