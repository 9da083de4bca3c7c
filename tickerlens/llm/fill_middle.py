"""Rearranges texts so that a model learns to fill in the middle.

A text is cut in two places, always between units: runs of letters A-Z, and
single other characters.  The cuts are found in a wavelet matrix over the
classes of the text's bytes.  Ranks in it count units and characters up to any
byte, so bisection on them finds where a given unit begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those rearranged, and of these, those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Classes of bytes: later bytes of a character, later letters of a run, other characters, first letters.
INNER_BYTE, INNER_LETTER, OTHER, FIRST_LETTER = range(4)


class WaveletMatrix:
    """Counts of classes 0 to 3 up to any place of a sequence, in two bits an item and their sums."""

    def __init__(self, classes: np.ndarray):
        self.planes = []
        for bit in (1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            sums = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.planes.append((packed, sums, len(ones) - int(sums[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    @staticmethod
    def _ones(plane: tuple, ends: np.ndarray) -> np.ndarray:
        """Ones before the given places of a plane."""
        packed, sums, _ = plane
        byte, bit = ends >> 3, ends & 7
        part = np.append(packed, np.uint8(0))[byte] & ((1 << bit) - 1).astype(np.uint8)
        return sums[byte] + np.bitwise_count(part)

    def rank(self, kind: int, ends: np.ndarray) -> np.ndarray:
        """Items of a class before each of the given places."""
        first = np.zeros(1, np.int64)
        for plane, bit in zip(self.planes, (kind >> 1 & 1, kind & 1), strict=True):
            before, ones = self._ones(plane, first), self._ones(plane, ends)
            first, ends = (plane[2] + before, plane[2] + ones) if bit else (first - before, ends - ones)
        return ends - first


def classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that begin at ``starts``."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    at = starts[starts < len(data)]
    first[at] = letter[at]
    inner = (data & 0xC0) == 0x80
    return np.select([first, letter, inner], [FIRST_LETTER, INNER_LETTER, INNER_BYTE], OTHER).astype(np.uint8)


def cuts(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and second cut.

    ``draws`` has two columns of numbers; each, divided by one more than the
    number of units, leaves the number of units before a cut.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    matrix = WaveletMatrix(classes(data, offsets[:-1]))

    def units(ends: np.ndarray) -> np.ndarray:
        return matrix.rank(OTHER, ends) + matrix.rank(FIRST_LETTER, ends)

    def characters(ends: np.ndarray) -> np.ndarray:
        return ends - matrix.rank(INNER_BYTE, ends)

    before = units(offsets)
    n = np.diff(before)
    wanted = np.sort(draws % (n[:, None] + 1), axis=1) + before[:-1, None]
    # The last byte place with no more than the wanted units before it is where the next unit begins.
    low, high = np.repeat(offsets[:-1, None], 2, axis=1), np.repeat(offsets[1:, None], 2, axis=1)
    while (low < high).any():
        middle = (low + high + 1) >> 1
        fits = units(middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return n, characters(low) - characters(offsets[:-1])[:, None]


def _draw(key: Column, seed: int, k: int) -> Column:
    """The k-th number from 0 to 2**32 - 1 drawn for a key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def rearrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Texts with a prefix, a suffix and a middle, in the order in which a model should read them.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out, and every
    row, repeated or not, gives one row:

    * ``n``: units of the text;
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``;
    * ``prefix_chars``, ``middle_chars``: length of the parts, null if plain;
    * ``output``: the parts, each behind its mark; a plain text as it is.

    Cuts and form depend on ``doc_id`` and ``seed`` alone.  Plain are a tenth of
    all texts, those that hold one of the marks, and empty ones; null counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.portions(batches, "text"):
            draws = np.stack([batch.column(k).to_numpy() for k in (2, 3)], axis=1)
            n, at = cuts(batch.column(1), draws)
            columns = [*batch.columns[:2], batch.column(4), pa.array(n), pa.array(at[:, 0]), pa.array(at[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "form", "n", "first", "second"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    h = [_draw(F.col("doc_id"), seed, k) for k in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (h[2] % 100 >= REARRANGED), "plain")
        .when(h[3] % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    drawn = docs.select("doc_id", text.alias("text"), h[0].alias("h1"), h[1].alias("h2"), form.alias("form"))
    key = docs.schema["doc_id"].dataType.simpleString()
    cut = drawn.mapInArrow(run, f"doc_id {key}, text string, form string, n long, first long, second long")
    first, second = F.col("first").cast("int"), F.col("second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    rearranged = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    plain = F.col("form") == "plain"
    return cut.select(
        "doc_id", "n", "form",
        F.when(~plain, F.col("first")).alias("prefix_chars"),
        F.when(~plain, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(plain, F.col("text")).otherwise(rearranged).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
