"""SentencePiece encoding and decoding as a weighted transducer.

The model file is compiled into a transducer over characters: the normaliser
(a space in front, spaces written as "▁"), one path per vocabulary piece, and
a byte fallback for every other character.  Composed with a text it gives the
lattice of all segmentations; the shortest path in the tropical semiring
(weights add along a path, the least wins) is the encoding.

* A unigram model's pieces weigh their negative scores.
* A BPE model's pieces follow one another only where its merges would leave
  them apart; any other step weighs infinity.  Exactly one path remains, and it
  is the one that merging gives.

Pieces hold "▁" only at their start, so a text falls apart into words that are
composed independently, each distinct one once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tickerlens.llm import words
from tickerlens.llm.lattice import Lattice, Pieces
from tickerlens.llm.staging import extended

#: Characters of the words composed at once; bounds working memory.
CELLS = 1_000_000
#: Piece ids decoded at once.
PIECES = 2_000_000
#: Weight of a character outside the vocabulary.
FALLBACK = 1e6
SPACE = "▁"
_BPE = 2


@dataclass
class Transducer:
    """A compiled model.  Arrays are indexed by piece id."""

    surface: list[bytes]
    usable: dict[str, int]
    byte_ids: np.ndarray
    weight: np.ndarray
    #: For BPE: when a piece is formed, and the two pieces it is formed from; else empty.
    formed: np.ndarray
    parts: np.ndarray


def _merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last two parts that merging joins into ``piece``; None if it never gets there."""
    symbols, last = list(piece), None
    while len(symbols) > 1:
        found = [(rank.get(a + b, len(rank)), k) for k, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        best, k = min(found)
        if best == len(rank):
            return None
        last = (symbols[k], symbols[k + 1])
        symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
    return last


def compile_model(content: bytes) -> Transducer:
    """Compile a SentencePiece model file, given as its content.

    Supports identity normalisation, a space put in front, and pieces with the
    space at their start; anything else raises ValueError.
    """
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    spec = model.normalizer_spec
    plain = not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
    n = tokenizer.get_piece_size()
    names = [tokenizer.id_to_piece(i) for i in range(n)]
    special = [tokenizer.is_control(i) or tokenizer.is_unknown(i) for i in range(n)]
    byte = [tokenizer.is_byte(i) for i in range(n)]
    usable = {names[i]: i for i in range(n) if not (special[i] or byte[i])}
    if not plain or sum(byte) != 256 or any(SPACE in x.lstrip(SPACE) for x in usable):
        raise ValueError("the model's normaliser or pieces are of a kind that is not supported")
    byte_ids = np.zeros(256, np.int32)
    surface = [b""] * n
    for i in range(n):
        if byte[i]:
            value = int(names[i][3:5], 16)
            byte_ids[value], surface[i] = i, bytes([value])
        elif not special[i]:
            surface[i] = names[i].replace(SPACE, " ").encode()
    scores = np.array([tokenizer.get_score(i) for i in range(n)])
    formed, parts = np.empty(0, np.int64), np.empty((0, 2), np.int64)
    if model.trainer_spec.model_type == _BPE:
        ordered = sorted(usable, key=lambda x: (-scores[usable[x]], usable[x]))
        rank = {x: k for k, x in enumerate(ordered)}
        formed, parts = np.zeros(n, np.int64), np.zeros((n, 2), np.int64)
        for piece in ordered:
            if len(piece) > 1:
                if last := _merge(piece, rank):
                    formed[usable[piece]] = rank[piece] + 1
                    parts[usable[piece]] = [usable[x] for x in last]
                else:
                    del usable[piece]
    return Transducer(surface, usable, byte_ids, -scores, formed, parts)


class Composer:
    """Composes words with a transducer and takes their shortest paths."""

    def __init__(self, model: Transducer):
        self.model = model
        self.pieces = Pieces(model.usable)
        self.bpe = len(model.formed) > 0
        if self.bpe:
            # Hashes of pieces, so that the hash of two joined pieces is cheap.
            base, n = 0x9E3779B97F4A7C15, len(model.surface)
            self.hash, self.shift = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for piece, i in model.usable.items():
                h, p = 0, 1
                for c in piece:
                    h, p = (h * base + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF, (p * base) & 0xFFFFFFFFFFFFFFFF
                self.hash[i], self.shift[i] = h, p

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of neighbours as they are.

        Undoes the merges of both sides, latest first.  If at some time the
        symbols at the border could join before the next merge, they would have.
        """
        m = self.model
        out = np.ones(len(left), bool)
        at = np.arange(len(left))
        limit = np.full(len(left), np.iinfo(np.int64).max)
        while len(at):
            which, numbers = self.pieces.find(self.hash[left] * self.shift[right] + self.hash[right])
            joins = np.zeros(len(at), bool)
            joins[which] = m.formed[numbers] < limit[which]
            out[at[joins]] = False
            first = m.formed[left] > m.formed[right]
            more = ~joins & ((m.formed[left] > 0) | (m.formed[right] > 0))
            limit = np.where(first, m.formed[left], m.formed[right] + 1)[more]
            left, right = np.where(first, m.parts[left, 1], left)[more], np.where(first, right, m.parts[right, 0])[more]
            at = at[more]
        return out

    def encode(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        sizes = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(-sizes, kind="stable")
        done, k = [(np.empty(0, np.int32), np.empty(0, np.int64))], 0
        while k < len(order):
            n = max(1, CELLS // (int(sizes[order[k]]) + 1))
            done.append(self._shortest(distinct.take(pa.array(order[k : k + n]))))
            k += n
        ids, counts = (np.concatenate(x) for x in zip(*done, strict=True))
        places = np.argsort(order)
        return words.gather(ids, np.cumsum(counts) - counts, counts, places), counts[places]

    def _shortest(self, some: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lattice, n = Lattice(some, self.pieces), len(some)
        cost = np.full((lattice.longest + 1, n), np.inf)
        cost[0] = 0
        last = np.full((lattice.longest + 1, n), -1, np.int32)  # id of the piece that ends here; -1: a fallback
        back = np.zeros((lattice.longest + 1, n), np.int32)  # where it starts
        for start in range(lattice.longest):
            for end, which, numbers in lattice.arcs(start):
                before, so_far = last[start, which], cost[start, which]
                fits = np.isfinite(so_far)
                if self.bpe and start:
                    check = np.flatnonzero(fits & (before >= 0))
                    fits[check] = self._apart(before[check], numbers[check])
                total = so_far + (0 if self.bpe else self.model.weight[numbers])
                fits &= total < cost[end, which]
                to = which[fits]
                cost[end, to], last[end, to], back[end, to] = total[fits], numbers[fits], start
            here = lattice.alive[start]
            stuck = np.flatnonzero(np.isfinite(cost[start, :here]) & ~self._known(lattice.at[start]))
            cost[start + 1, stuck], back[start + 1, stuck] = cost[start, stuck] + FALLBACK, start
        # Walk all paths back together.
        at, steps = lattice.sizes.copy(), []
        active = np.flatnonzero(at > 0)
        while len(active):
            here = at[active]
            steps.append((active, last[here, active], here))
            at[active] = back[here, active]
            active = active[at[active] > 0]
        if not steps:
            return np.empty(0, np.int32), np.zeros(n, np.int64)
        owner, ids, place = (np.concatenate(x) for x in zip(*steps, strict=True))
        word = lattice.order[owner]
        sort = np.lexsort((place, word))
        return self._bytes(some, word[sort], ids[sort], place[sort])

    def _known(self, chars: np.ndarray) -> np.ndarray:
        known = np.zeros(len(chars), bool)
        known[self.pieces.find(chars)[0]] = True
        return known

    def _bytes(self, some: pa.Array, word: np.ndarray, ids: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write each fallback character as the ids of its UTF-8 bytes."""
        odd = np.flatnonzero(ids < 0)
        n = np.ones(len(ids), np.int64)
        text = {int(w): some[int(w)].as_py() for w in np.unique(word[odd])}
        raw = [self.model.byte_ids[list(text[int(word[k])][end[k] - 1].encode())] for k in odd]
        n[odd] = [len(x) for x in raw]
        out = np.repeat(ids, n)
        if raw:
            first = (np.cumsum(n) - n)[odd]
            out[words.spread(first, n[odd], np.arange(len(odd)))] = np.concatenate(raw)
        return out.astype(np.int32), np.bincount(word, n, len(some)).astype(np.int64)


def marked_words(texts: pa.Array) -> words.Words:
    """Normalise texts and cut them before each run of "▁" and around line feeds."""
    some = pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), "")
    runs = pc.fill_null(pc.match_substring(some, SPACE + SPACE), False)
    cut = pc.replace_substring(some, SPACE, " " + SPACE)
    if pc.any(runs).as_py():
        cut = pc.replace_with_mask(cut, runs, pc.replace_substring_regex(some.filter(runs), f"{SPACE}+", r" \0"))
    cut = pc.if_else(pc.equal(texts, ""), "", pc.replace_substring(cut, "\n", " \n "))
    return words.from_lists(pc.split_pattern(cut, " "))


def encode_texts(composer: Composer, texts: pa.Array) -> pa.ListArray:
    """Piece ids of each text; null and empty texts have none."""
    found = marked_words(texts)
    ids, sizes = composer.encode(found.distinct)
    ends = np.concatenate([[0], np.cumsum(sizes[found.codes])])
    flat = words.gather(ids, np.cumsum(sizes) - sizes, sizes, found.codes)
    return pa.ListArray.from_arrays(pa.array(ends[found.starts].astype(np.int32)), pa.array(flat, pa.int32()))


def decode_texts(surface: pa.Array, pieces: pa.ListArray) -> pa.Array:
    """Texts of lists of piece ids, the normaliser's first space taken off."""
    flat = surface.take(pieces.flatten())
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat), pa.scalar(b"", surface.type))
    spaced = pc.starts_with(joined, " ")
    return pc.if_else(spaced, pc.binary_replace_slice(joined, 0, 1, b""), joined)


def encode(docs: DataFrame, model: Transducer) -> DataFrame:
    """Add ``pieces``, the piece ids of ``text``, to ``docs``; a null text has none.

    A column of that name is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = Composer(model)
        for batch in words.portions(batches, "text"):
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, encode_texts(composer, texts)], [*batch.schema.names, "pieces"]
            )

    keep = docs.drop("pieces")
    return keep.mapInArrow(run, extended(keep, "pieces array<int>"))


def decode(encoded: DataFrame, model: Transducer) -> DataFrame:
    """Add ``decoded``, the text of ``pieces``; a column of that name is replaced.

    Bytes that are no valid UTF-8 come back as U+FFFD.
    """
    surface = pa.array(model.surface, pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.portions(batches, "pieces", PIECES):
            found = decode_texts(surface, batch.column(batch.schema.get_field_index("pieces")))
            try:
                text = found.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    keep = encoded.drop("decoded")
    return keep.mapInArrow(run, extended(keep, "decoded string"))
