"""Encode whole texts with a public word-level BPE tokenizer, distinct words once.

Such a tokenizer drops white space and never merges across it, nor across the
border between a word and the punctuation that ends it.  So a text's ids are
the ids of its parts in turn, and each distinct part needs encoding only once
per batch.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerlens.llm import words

#: A word of printable ASCII and Latin letters, split before its last punctuation.
#: Words with "<" are left alone, since a special token starts with it.
_PARTS = r"^(?P<head>(?:[!-;=-~À-ÖØ-öø-ÿ]*[a-z0-9À-ÖØ-öø-ÿ])?)(?P<tail>[!-/:;=-@\[-`{-~]*)$"
#: Letters that stay letters, one for one, when the tokenizer lower-cases them.
_LETTERS = "^[a-zà-öø-ÿÀ-ÖØ-Þ]+$"
#: Runs of letters encoded as one string.
JOINED = 1000
#: Parts encoded at once; the tokenizer's own results take some hundred bytes an id.
AT_ONCE = 32_000
#: Bytes of text to encode at once: the more, the more often a word repeats.
PORTION = 24 << 20


@lru_cache(maxsize=1)
def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON text, built once for all tasks of a worker process."""
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether its piece ends a word."""
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
    return ends


def _ids(tokenizer: Tokenizer, texts: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many each text has."""
    ids, sizes = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for k in range(0, len(texts), at_once):
        found = [x.ids for x in tokenizer.encode_batch_fast(texts[k : k + at_once], add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
    return np.concatenate(ids), np.concatenate(sizes)


def _encode(tokenizer: Tokenizer, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts in one array, and how many each part has.

    A run of letters ends with its only word-end id, so such parts are encoded
    many to a string, which is faster, and told apart by those ids.
    """
    letters = pc.match_substring_regex(parts, _LETTERS).to_numpy(zero_copy_only=False)
    whole = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])
    runs = parts.filter(pa.array(letters)).to_pylist()
    joined = [" ".join(runs[k : k + JOINED]) for k in range(0, len(runs), JOINED)]
    first_ids, _ = _ids(tokenizer, joined, AT_ONCE // JOINED)
    other_ids, other_sizes = _ids(tokenizer, parts.filter(pa.array(~letters)).to_pylist(), AT_ONCE)
    sizes = np.concatenate([
        np.diff(np.flatnonzero(_word_ends(tokenizer)[first_ids]), prepend=-1),
        other_sizes,
    ])
    # Back to the order of the parts.
    places = np.argsort(whole)
    ids = np.concatenate([first_ids, other_ids])
    return words.gather(ids, np.cumsum(sizes) - sizes, sizes, places), sizes[places]


def _distinct_ids(tokenizer: Tokenizer, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``_encode``, for distinct words; case and last punctuation are set apart first."""
    split = pc.extract_regex(pc.ascii_lower(distinct), _PARTS)
    heads = pc.if_else(pc.is_valid(split), pc.struct_field(split, "head"), distinct)
    tails = pc.fill_null(pc.struct_field(split, "tail"), "")
    parts = pa.concat_arrays([heads, tails]).dictionary_encode()
    ids, sizes = _encode(tokenizer, parts.dictionary)
    starts = np.cumsum(sizes) - sizes
    codes = parts.indices.to_numpy().reshape(2, -1).T
    return words.gather(ids, starts, sizes, codes.ravel()), sizes[codes].sum(axis=1)


def encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and ``starts`` (one entry more than texts).

    Text i's ids, ``ids[starts[i]:starts[i + 1]]``, equal
    ``tokenizer.encode(text, add_special_tokens=False).ids``; a null text has none.
    """
    found = words.split(texts)
    if not len(found.codes):
        return np.empty(0, np.uint32), found.starts
    ids, sizes = _distinct_ids(tokenizer, found.distinct)
    ends = np.concatenate([[0], np.cumsum(sizes[found.codes])])
    return words.gather(ids, np.cumsum(sizes) - sizes, sizes, found.codes), ends[found.starts]


def lengths(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Number of ids of each text."""
    found = words.split(texts)
    if not len(found.codes):
        return np.zeros(len(texts), np.int64)
    return words.sums(_distinct_ids(tokenizer, found.distinct)[1][found.codes], found.starts)
