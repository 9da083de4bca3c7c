"""Words of a batch of texts, each distinct word handled once.

Natural text repeats its words, so costly work on a word (tokenising it,
scoring it) is done once per distinct word of an Arrow batch and then spread
over the places where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once where working memory is several times the text.
PORTION = 8 << 20


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Rows of Arrow batches, in order, in slices with up to ``size`` bytes in ``column``, or items if it holds lists.

    A single longer value is a slice of its own.  No data is copied.  Memory that
    work on a slice has freed goes back to the system before the next one.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(first, last - first)
            pa.default_memory_pool().release_unused()
            first = last


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are text i's words, as places in ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def from_lists(lists: pa.Array) -> Words:
    """Words from a list<string> array; empty strings are dropped, null lists are empty."""
    flat = lists.flatten()
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    starts = np.concatenate([[0], ends]).astype(np.int64)
    if blank >= 0:
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[starts]
        codes = codes[keep]
    return Words(starts, codes, coded.dictionary)


def split(texts: pa.Array) -> Words:
    """Runs of characters other than space, tab, line feed, \\v, \\f and carriage return."""
    return from_lists(pc.ascii_split_whitespace(texts))


def spread(starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Places of the values of ``codes`` in a flat array.

    Item c of the flat array's items holds places ``starts[c]`` up to
    ``starts[c] + sizes[c]``; the result lists them for each code in turn.
    """
    n = sizes[codes]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts[codes] - (ends - n), n)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``values[spread(starts, sizes, codes)]``, made in pieces that bound the memory for places."""
    at_once = 1 << 17
    pieces = [values[spread(starts, sizes, codes[k : k + at_once])] for k in range(0, len(codes), at_once)]
    return np.concatenate([values[:0], *pieces])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values[starts[i]:starts[i + 1]]`` for each i; empty ranges give 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[starts[1:]] - total[starts[:-1]]
