"""Token ids as compact binary segments: patched frame-of-reference blocks.

A token file is a Parquet folder with one row per segment, so Spark's writers
commit it as a whole and any store that Spark reaches can hold it.  Segments
are in ascending document order: by ``part``, then by ``segment``.  Columns:

* ``part``, ``segment``: place of the segment;
* ``n_ids``: number of ids in it;
* ``doc_ids``, ``doc_sizes``: documents of the segment (long) and their numbers
  of ids (int), little-endian;
* ``index``: byte offset in ``data`` at which each block starts, unsigned
  32-bit little-endian;
* ``data``: the blocks.

A block holds 512 ids (the last one is padded with its first id):

* smallest id, 4 bytes little-endian; bit width, 1 byte; number of exceptions,
  2 bytes little-endian;
* the ids less the smallest, each cut to the bit width, packed high bit first.
  The width fits at least 90% of the block's ids;
* positions of the ids that need more bits (2 bytes each), then the full
  differences of those ids (4 bytes each), little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm import tokens, words
from tickerlens.llm.staging import attach, staged

BLOCK = 512
HEAD = 7
#: Share of a block's ids that its bit width must fit.
FITS = 0.9
#: Ids of one segment, unless a single document has more.
SEGMENT = 1 << 20
#: Blocks packed at once; bounds working memory.
CHUNK = 256

SEGMENT_SCHEMA = (
    "part int, segment int, n_ids long, doc_ids binary, doc_sizes binary, index binary, data binary"
)


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``values`` packed to ``width`` bits each, high bit first."""
    kind, full = (">u2", 16) if width <= 16 else (">u4", 32)
    flat = np.unpackbits(values.astype(kind).view(np.uint8), axis=1)
    return np.packbits(flat.reshape(len(values), BLOCK, full)[:, :, full - width :].reshape(len(values), -1), axis=1)


def _unbits(packed: np.ndarray, width: int) -> np.ndarray:
    kind, full = (">u2", 16) if width <= 16 else (">u4", 32)
    flat = np.zeros((len(packed), BLOCK, full), np.uint8)
    flat[:, :, full - width :] = np.unpackbits(packed, axis=1).reshape(len(packed), BLOCK, width)
    return np.packbits(flat.reshape(len(packed), -1), axis=1).view(kind).astype(np.uint32)


def _at(offsets: np.ndarray, size: int) -> np.ndarray:
    return offsets[:, None] + np.arange(size)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of the ids as bytes, and the offset at which each block starts."""
    if not len(ids):
        return np.empty(0, np.uint8), np.empty(0, np.uint32)
    short = -len(ids) % BLOCK
    ids = np.concatenate([ids, np.full(short, ids[len(ids) // BLOCK * BLOCK] if short else 0)]).astype(np.uint32)
    blocks = ids.reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    fits = np.partition(rest, int(FITS * BLOCK), axis=1)[:, int(FITS * BLOCK)]
    width = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.int64)
    row, place = np.nonzero(rest >= (np.int64(1) << width)[:, None])
    odd = np.bincount(row, minlength=len(blocks))
    size = HEAD + width * (BLOCK // 8) + 6 * odd
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    out[_at(start, 4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[start + 4] = width
    out[_at(start + 5, 2)] = odd.astype("<u2").view(np.uint8).reshape(-1, 2)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        for k in range(0, len(same), CHUNK):
            some = same[k : k + CHUNK]
            low = rest[some] & np.uint32((1 << int(w)) - 1)
            out[_at(start[some] + HEAD, int(w) * BLOCK // 8)] = _bits(low, int(w))
    nth = np.arange(len(row)) - np.repeat(np.cumsum(odd) - odd, odd)
    patch = start[row] + HEAD + width[row] * (BLOCK // 8)
    out[_at(patch + 2 * nth, 2)] = place.astype("<u2").view(np.uint8).reshape(-1, 2)
    out[_at(patch + 2 * odd[row] + 4 * nth, 4)] = rest[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, start.astype(np.uint32)


def unpack(data: np.ndarray, index: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    start = index.astype(np.int64)
    if not len(start):
        return np.empty(0, np.uint32)
    least = data[_at(start, 4)].view("<u4")
    width = data[start + 4].astype(np.int64)
    odd = data[_at(start + 5, 2)].view("<u2").ravel().astype(np.int64)
    rest = np.zeros((len(start), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        for k in range(0, len(same), CHUNK):
            some = same[k : k + CHUNK]
            rest[some] = _unbits(data[_at(start[some] + HEAD, int(w) * BLOCK // 8)], int(w))
    row = np.repeat(np.arange(len(start)), odd)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(odd) - odd, odd)
    patch = start[row] + HEAD + width[row] * (BLOCK // 8)
    place = data[_at(patch + 2 * nth, 2)].view("<u2").ravel()
    rest[row, place] = data[_at(patch + 2 * odd[row] + 4 * nth, 4)].view("<u4").ravel()
    return (rest + least).ravel()[:n_ids]


def write(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write them to a new token file at ``path``.

    Documents stand in ascending ``doc_id`` order, each followed by ``end_id``;
    a null or empty text is that id alone, and repeated rows are all written.
    ``tokenizer`` is the text of a tokenizer's JSON file.  Segments are
    small, so memory does not grow with the corpus.
    """

    def segment(part: int, number: int, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        data, index = pack(ids)
        held = [doc_ids.astype("<i8"), sizes.astype("<i4"), index.astype("<u4"), data]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64())]
            + [pa.array([x.tobytes()], pa.binary()) for x in held],
            ["part", "segment", "n_ids", "doc_ids", "doc_sizes", "index", "data"],
        )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model = tokens.load(tokenizer)
        part = TaskContext.get().partitionId()
        number = 0
        for batch in words.portions(batches, "text", tokens.PORTION):
            ids, starts = tokens.encode(model, batch.column(1))
            ids = np.insert(ids, starts[1:], end_id)
            ends = starts[1:] + np.arange(1, len(starts))
            first = 0
            while first < len(ends):
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + SEGMENT, side="right")))
                doc_ids = batch.column(0).slice(first, last - first).to_numpy()
                yield segment(part, number, doc_ids, np.diff(ends[first:last], prepend=begin), ids[begin : ends[last - 1]])
                first, number = last, number + 1

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a token file with ``start``, the number of ids before each."""
    found = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        found.groupBy("part")
        .agg(F.sum("n_ids").alias("ids"))
        .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    )
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        found.select("part", "segment", "n_ids")
        .withColumn("within", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "segment", (F.col("part_start") + F.col("within")).alias("start"))
    )
    return attach(found, staged(starts, "segment-starts"), ["part", "segment"])


def documents(segments: DataFrame) -> DataFrame:
    """Each document's ids, decoded: doc_id, start, n_tokens and their checksum.

    ``ids_crc32`` is the unsigned crc32 of the ids as little-endian unsigned
    32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, doc_ids, doc_sizes, index, data, start in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                ids = unpack(np.frombuffer(data, np.uint8), np.frombuffer(index, "<u4"), n).astype("<u4")
                sizes = np.frombuffer(doc_sizes, "<i4").astype(np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(ids).cast("B")
                crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(doc_ids, "<i8")),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return segments.select("n_ids", "doc_ids", "doc_sizes", "index", "data", "start").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
