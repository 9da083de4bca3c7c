"""Segmentation lattices of many short strings at once.

The lattice of a string has an arc for each vocabulary piece that stands in
it.  Strings are laid out position by position, longest string first, so the
arcs that leave one position are plain array slices over all strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerlens.llm.words import Words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 22


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


class Pieces:
    """Looks up vocabulary pieces by the hash of their characters."""

    def __init__(self, pieces: dict[str, int]):
        """``pieces``: piece to its number."""
        self.longest = max(map(len, pieces), default=0)
        hashes = np.zeros(len(pieces), np.uint64)
        for k, piece in enumerate(pieces):
            h = 0
            for c in piece:
                h = (h * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = h
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.numbers = np.fromiter(pieces.values(), np.int64, len(pieces))[order]
        self.seen = np.zeros(1 << _SLOTS, bool)
        self.seen[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _BASE) >> np.uint64(64 - _SLOTS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that are pieces, and the numbers of those pieces."""
        maybe = np.flatnonzero(self.seen[self._slot(hashes)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        right = self.hashes[at] == hashes[maybe]
        return maybe[right], self.numbers[at[right]]


def parts(strings: pa.Array, pieces: Pieces) -> Words:
    """Strings cut wherever no piece spans the place.

    Every segmentation of a string cuts there too, so the parts can be handled
    on their own, and long unspaced text becomes many short strings.
    """
    text = "".join(strings.to_pylist())
    chars = _chars(text)
    spans, hashes = np.zeros(len(chars) + 1, np.int32), chars
    for size in range(2, min(len(chars), pieces.longest) + 1):
        hashes = hashes[:-1] * _BASE + chars[size - 1 :]
        which, _ = pieces.find(hashes)
        spans[which + 1] += 1
        spans[which + size] -= 1
    ends = np.cumsum(pc.utf8_length(strings).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = np.concatenate([[0], ends]).astype(np.int64)
    free = np.cumsum(spans) == 0
    free[first] = True
    cut = np.flatnonzero(free)
    data = text.encode()
    places = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
    offsets = pa.py_buffer(places[cut].astype(np.int64))
    found = pa.LargeStringArray.from_buffers(len(cut) - 1, offsets, pa.py_buffer(data)).dictionary_encode()
    return Words(np.searchsorted(cut, first), found.indices.to_numpy(), found.dictionary)


class Lattice:
    """Strings of one batch, longest first: ``order`` gives their places in the batch."""

    def __init__(self, strings: pa.Array, pieces: Pieces):
        sizes = pc.utf8_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
        self.pieces = pieces
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        self.longest = int(self.sizes[0]) if len(sizes) else 0
        #: Number of strings that have a character at each position.
        self.alive = np.searchsorted(-self.sizes, -np.arange(self.longest + 1), side="left")
        flat, first = _chars("".join(strings.to_pylist())), np.cumsum(sizes) - sizes
        first = first[self.order]
        self.at = [flat[first[: self.alive[s]] + s] for s in range(self.longest)]

    def arcs(self, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Arcs from a position: (end, strings, numbers of the pieces)."""
        hashes = np.zeros(self.alive[start], np.uint64)
        for end in range(start + 1, min(self.longest, start + self.pieces.longest) + 1):
            hashes = hashes[: self.alive[end - 1]] * _BASE + self.at[end - 1]
            which, numbers = self.pieces.find(hashes)
            if len(which):
                yield end, which, numbers
