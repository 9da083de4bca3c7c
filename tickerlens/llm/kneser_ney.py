"""Scores texts with an interpolated modified Kneser-Ney model of word sequences.

The model covers all sequences of the learning texts, so it grows with them, and
no worker ever needs all of it:

1. Documents are coded once, in portions of bounded size: distinct words as
   64-bit hashes, and the texts as places in that list.
2. For each order, from the longest sequences down, every portion sends its
   distinct sequences, sorted by hash, to the shards that hold their ranges.  A
   shard keeps its sequences as one sorted hash array with their counts beside
   it, memory-mapped, and answers each portion's sequences from it.
3. A sequence is owned by one of the portions that hold it.  Owners count the
   shorter sequences inside for the next order, so that each counts once.
4. With the answers of all orders at hand, each portion scores its texts.

Only counts of counts, a dozen numbers an order, reach the driver.  A very
common sequence costs one entry per portion, whatever its number of uses.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words
from tickerlens.llm.staging import staged

#: Words of the longest sequences counted.
ORDER = 3
#: Bytes of text in a portion.
PORTION = 12 << 20
#: Sequences of one order that a shard receives, on average.
SHARD = 4_000_000
#: Hashes that stand for the place before a text and for its end.
BEFORE, END = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

CODED = "portion long, places long, doc_id array<long>, learn array<boolean>, starts binary, codes binary, words binary"
REQUEST = "shard int, portion long, hashes binary, counts binary"
ANSWER = "order int, shard int, portion long, sequences long, counts binary"
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def pack(x: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, their like bytes side by side."""
    planes = np.ascontiguousarray(x.astype(np.uint64, copy=False).reshape(-1).view(np.uint8).reshape(-1, 8).T)
    return len(planes[0]).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers given to ``pack``, in 32 bits if all of them fit."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    size, kind = (8, np.uint64) if planes[4:].any() else (4, np.uint32)
    return np.ascontiguousarray(planes[:size].T).reshape(-1).view(kind)


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _mapped(x: np.ndarray) -> np.ndarray:
    """``x`` in a memory-mapped scratch file of this task, which vanishes with it."""
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, x.dtype, "w+", shape=x.shape)
    out[:] = x
    return out


def _order(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes in ascending order: their high bits are sorted with the places in the low ones."""
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & low).view(np.int64)
    found = hashes[order]
    # Different hashes with the same high bits are rare.
    return order if (found[1:] >= found[:-1]).all() else np.argsort(hashes)


def code(docs: DataFrame, learn: Column, order: int) -> DataFrame:
    """Portions of coded documents: each text is ``order - 1`` pads, its words and an end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in words.portions(batches, "text", PORTION):
            found = words.split(pc.ascii_lower(batch.column(1)))
            hashes = pd.util.hash_array(found.distinct.to_numpy(zero_copy_only=False), categorize=False)
            sizes = np.diff(found.starts) + order
            starts = np.cumsum(sizes) - sizes
            codes = np.zeros(int(sizes.sum()), np.uint64)
            codes[starts + sizes - 1] = 1
            inner = np.ones(len(codes), bool)
            inner[starts + sizes - 1] = False
            for k in range(order - 1):
                inner[starts + k] = False
            codes[inner] = found.codes + 2
            yield pa.RecordBatch.from_pylist(
                [{
                    "portion": portion,
                    "places": len(codes),
                    "doc_id": batch.column(0).to_pylist(),
                    "learn": batch.column(2).to_pylist(),
                    "starts": pack(starts),
                    "codes": pack(codes),
                    "words": pack(np.concatenate([[BEFORE, END], hashes.astype(np.uint64)])),
                }],
                schema,
            )
            portion += 1

    schema = pa.schema([
        ("portion", pa.int64()), ("places", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
        ("starts", pa.binary()), ("codes", pa.binary()), ("words", pa.binary()),
    ])
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    return rows.mapInArrow(run, CODED)


@dataclass
class Sequences:
    """Distinct sequences of one order in a portion."""

    hashes: np.ndarray
    #: A place where each of them ends.
    ends: np.ndarray
    #: For each place of the portion, the number of the sequence that ends there.
    at: np.ndarray


class Portion:
    """The coded documents of one portion."""

    def __init__(self, row: dict, order: int):
        self.doc_id, self.order = row["doc_id"], order
        self.learn = np.array(row["learn"], bool)
        self.starts = unpack(row["starts"]).astype(np.int64)
        self.tokens = unpack(row["words"])[unpack(row["codes"])]
        sizes = np.diff(self.starts, append=len(self.tokens))
        self.place = np.arange(len(self.tokens), dtype=np.int32) - np.repeat(self.starts.astype(np.int32), sizes)
        #: Places of words and ends; the others are pads.
        self.real = self.place >= order - 1
        self.learned = self.real & np.repeat(self.learn, sizes)

    def sequences(self, order: int) -> Sequences:
        rolled = self.tokens
        for _ in range(order - 1):
            before = np.concatenate([[BEFORE], rolled[:-1]])
            before = (before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            rolled = (before ^ (before >> np.uint64(29))) + self.tokens
        ends = np.flatnonzero(self.place >= order - 1)
        ends = ends[_order(rolled[ends])]
        rolled = rolled[ends]
        first = np.diff(rolled, prepend=~rolled[:1]) != 0
        at = np.zeros(len(self.tokens), np.int32)
        at[ends] = np.cumsum(first, dtype=np.int32) - 1
        return Sequences(rolled[first], ends[first], at)

    def counts(self, order: int, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """What this portion adds to its sequences of an order: hashes, and one row for each kind of count.

        ``longer`` holds the answers for sequences that are one word longer.
        For the longest order, row 0 counts uses.  For others it counts the
        distinct words before, and rows 1 to 4 describe what follows a sequence:
        the sum of counts, and how many sequences have count 1, 2, and more.
        For single words, the last row counts uses.
        """
        own = self.sequences(order)
        n = len(own.hashes)
        uses, out = np.bincount(own.at[self.learned], minlength=n), []
        if longer is None:
            out.append(uses)
        else:
            mine = np.flatnonzero(longer[-1])
            ends, count = self.sequences(order + 1).ends[mine], longer[0][mine]
            before = own.at[ends - 1]
            out += [np.bincount(own.at[ends], minlength=n), np.bincount(before, count, n).astype(np.int64)]
            out += [np.bincount(before[np.minimum(count, 3) == k], minlength=n) for k in (1, 2, 3)]
        if order == 1:
            out.append(uses)
        return own.hashes, np.stack(out)


def _requests(portion: int, hashes: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row for each shard whose range holds some of the sorted hashes."""
    cuts = np.searchsorted(hashes, np.arange(1, shards, dtype=np.uint64) * np.uint64((2**64 - 1) // shards))
    cuts = np.concatenate([[0], cuts, [len(hashes)]])
    some = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[s], cuts[s + 1]) for s in some]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(some, pa.int32()),
            pa.array([portion] * len(some), pa.int64()),
            pa.array([_pack_sorted(hashes[p]) for p in parts], pa.binary()),
            pa.array([pack(counts[:, p]) for p in parts], pa.binary()),
        ],
        ["shard", "portion", "hashes", "counts"],
    )


def _answers(order: int, requests: pa.Table) -> pa.Table:
    """Totals over all portions for each portion's sequences of one shard, and who owns them.

    One more row, for portion -1, has the shard's counts of counts.
    """
    requests = requests.sort_by("portion")
    keys = [k.as_py() for k in requests["hashes"]]
    every = np.concatenate([_unpack_sorted(k) for k in keys])
    every.sort()
    hashes = _mapped(every[np.diff(every, prepend=~every[:1]) != 0])
    del every
    total, owned, asked = None, np.zeros(len(hashes), bool), []
    for k, c in zip(keys, requests["counts"], strict=True):
        at = np.searchsorted(hashes, _unpack_sorted(k)).astype(np.int32)
        counts = unpack(c.as_py()).reshape(-1, len(at))
        total = np.zeros((len(counts), len(hashes)), np.uint64) if total is None else total
        total[:, at] += counts
        mine = (counts[0] > 0) & ~owned[at]
        owned[at[mine]] = True
        asked.append((at, mine))
    rows = [pack(np.concatenate([total[:, at], mine[None].astype(np.uint64)])) for at, mine in asked]
    summary = [np.count_nonzero(total[0] == k) for k in (1, 2, 3, 4)]
    summary += [int(total[0].sum()), np.count_nonzero(total[0]), int(total[-1].sum()), np.count_nonzero(total[-1])]
    n = len(rows) + 1
    return pa.table({
        "order": pa.array([order] * n, pa.int32()),
        "shard": pa.array([requests["shard"][0].as_py()] * n, pa.int32()),
        "portion": pa.array([*requests["portion"].to_pylist(), -1], pa.int64()),
        "sequences": pa.array([*(len(at) for at, _ in asked), len(hashes)], pa.int64()),
        "counts": pa.array([*rows, pack(np.array(summary))], pa.binary()),
    })


def _joined(answers: pa.Table, order: int) -> np.ndarray:
    """A portion's answers of one order, in order of hash: totals, and a last row that marks owned sequences."""
    some = answers.filter(pc.equal(answers["order"], order)).sort_by("shard")
    found = zip(some["counts"], some["sequences"].to_pylist(), strict=True)
    return np.concatenate([unpack(c.as_py()).reshape(-1, n) for c, n in found], axis=1)


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from the numbers of sequences counted 1, 2, 3 and 4 times.

    Where one of those numbers is 0, half of the count is taken off.
    """
    if not all(n[:4] > 0):
        return np.array([0, 0.5, 1, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)])
    return np.concatenate([[0], np.clip(found, 0.01, [0.99, 1.99, 2.99])])


@dataclass
class Summary:
    """Of one order: discounts, number of sequences counted 1, 2 and more times, and the sum of counts."""

    discounts: np.ndarray
    kinds: np.ndarray
    total: int
    tokens: int
    vocabulary: int


def _summary(answers: DataFrame) -> Summary:
    rows = answers.where("portion = -1").select("counts").toLocalIterator()
    n = sum((unpack(r[0]).astype(np.int64) for r in rows), np.zeros(8, np.int64))
    return Summary(discounts(n), np.array([n[0], n[1], n[5] - n[0] - n[1]]), int(n[4]), int(n[6]), int(n[7]))


def probabilities(portion: Portion, answers: list[np.ndarray], summaries: list[Summary]) -> np.ndarray:
    """The model's probability of each word and end of a portion, given the words before it."""
    real = np.flatnonzero(portion.real)
    out = np.full(len(real), 1 / (summaries[0].vocabulary + 1))
    before = np.repeat(np.array([[summaries[0].total, *summaries[0].kinds]]).T, len(real), axis=1)
    for k, (found, summary) in enumerate(zip(answers, summaries, strict=True)):
        at = portion.sequences(k + 1).at
        count, off = found[0][at[real]], summary.discounts
        known = before[0] > 0
        out *= sum(d * b for d, b in zip(off[1:], before[1:], strict=True)) + ~known
        out += count - off[np.minimum(count, 3)]
        out /= np.maximum(before[0], 1)
        before = found[1:5, at[real - 1]] if k + 1 < len(answers) else before
    return out


def _scores(row: dict, answers: pa.Table, summaries: list[Summary]) -> pa.Table:
    portion = Portion(row, len(summaries))
    found = [_joined(answers, k + 1) for k in range(len(summaries))]
    count = found[0][-2][portion.sequences(1).at]
    base = np.log10((count + 1) / (summaries[0].tokens + summaries[0].vocabulary + 1))
    score = np.zeros(len(count))
    score[portion.real] = np.log10(probabilities(portion, found, summaries))

    def per_text(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(portion.real, x, 0), portion.starts)

    return pa.table({
        "doc_id": pa.array(portion.doc_id, pa.int64()),
        "learned": pa.array(portion.learn),
        "n_tokens": per_text(np.ones(len(count), np.int64)),
        "n_known": per_text((count > 0).astype(np.int64)),
        "base_score": per_text(base),
        "score": per_text(score),
    })


def score(docs: DataFrame, learn: Column, order: int = ORDER) -> tuple[DataFrame, int]:
    """Log10 probability of every text, by a model of the texts for which ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A-Z count
    as lower case.  Tokens are runs of characters other than white space, and an
    end after each text, so an empty or null text has one token.  Returns one row
    per row of ``docs``, repeated ones too, and the number of tokens learned from:

    * ``learned``: whether the text was learned from (a null ``learn`` is false);
    * ``n_tokens``, ``n_known``: its tokens, and those that learning texts hold;
    * ``base_score``: log10 probability by single tokens with add-one smoothing;
    * ``score``: log10 probability by the model.
    """
    coded = staged(code(docs, learn, order), "coded")
    places = coded.select(F.sum("places")).first()[0] or 0
    shards = -(-places // SHARD)
    answers, summaries = None, []
    for k in range(order, 0, -1):
        answered = staged(_exchange(coded, answers, k, order, shards), "answers")
        answers = answered if answers is None else answers.unionAll(answered)
        summaries.insert(0, _summary(answered))

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        return _scores(left.to_pylist()[0], right, summaries)

    asked = answers.where("portion >= 0")
    found = coded.groupBy("portion").cogroup(asked.groupBy("portion")).applyInArrow(finish, SCORED)
    return found, summaries[0].tokens


def _exchange(coded: DataFrame, answers: DataFrame | None, k: int, order: int, shards: int) -> DataFrame:
    """Answers for all sequences of ``k`` words."""

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _requests(row["portion"], *Portion(row, order).counts(k, None), shards)

    def shorter(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        found = Portion(row, order).counts(k, _joined(right, k + 1))
        return pa.Table.from_batches([_requests(row["portion"], *found, shards)])

    if answers is None:
        requests = coded.mapInArrow(longest, REQUEST)
    else:
        asked = answers.where((F.col("order") == k + 1) & (F.col("portion") >= 0))
        requests = coded.groupBy("portion").cogroup(asked.groupBy("portion")).applyInArrow(shorter, REQUEST)
    return requests.groupBy("shard").applyInArrow(lambda table: _answers(k, table), ANSWER)
