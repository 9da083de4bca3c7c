"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum, over all ways to cut it into
pieces, of the product of their probabilities; the forward algorithm adds them
up without listing them.  A text takes the language under which its words are
most probable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm import words
from tickerlens.llm.lattice import Lattice, Pieces, parts
from tickerlens.llm.staging import extended

UNKNOWN = "und"
#: Count added to every piece of every language.
SMOOTHING = 0.1
#: Words of one lattice; bounds working memory.
CHUNK = 10_000


@dataclass
class LanguageModel:
    """``log_probabilities[k, j]``: piece k in language ``languages[j]``."""

    languages: list[str]
    pieces: list[str]
    log_probabilities: np.ndarray


def letters(texts: pa.Array) -> words.Words:
    """Lower-case words of each text with everything but letters taken out."""
    found = words.split(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(found.distinct), r"[^\pL\pM]+", "")
    # Marks alone, as in many emoji, are no word.
    plain = pc.if_else(pc.match_substring_regex(plain, r"\pL"), plain, "").dictionary_encode()
    codes = plain.indices.to_numpy(zero_copy_only=False)[found.codes] if len(found.codes) else found.codes
    sizes = pc.utf8_length(plain.dictionary).to_numpy(zero_copy_only=False)
    keep = sizes[codes] > 0 if len(codes) else np.zeros(0, bool)
    starts = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[found.starts]
    return words.Words(starts, codes[keep], plain.dictionary)


def piece_counts(docs: DataFrame, piece_model: bytes) -> DataFrame:
    """Pieces that the tokenizer cuts each language's words into, counted: lang, piece, n.

    ``docs`` has ``text`` and ``lang``; rows with a null in either are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        total: dict[str, np.ndarray] = {}
        for batch in words.portions(batches, "text"):
            found = letters(batch.column(0))
            langs = batch.column(1).dictionary_encode()
            of_word = np.repeat(langs.indices.to_numpy(), np.diff(found.starts))
            cut = model.encode(found.distinct.to_pylist(), num_threads=1)
            owner = np.repeat(np.arange(len(cut)), np.fromiter(map(len, cut), np.int64, len(cut)))
            ids = np.fromiter((i for x in cut for i in x), np.int64, len(owner))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(found.codes[of_word == k], minlength=len(cut))
                seen = np.bincount(ids, times[owner], model.get_piece_size())
                total[lang] = total.get(lang, 0) + seen
        for lang, n in total.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(n[some].astype(np.int64))],
                ["lang", "piece", "n"],
            )

    labelled = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    return labelled.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, piece_model: bytes) -> LanguageModel:
    """Learn piece probabilities from all labelled rows of ``docs`` (text, lang).

    ``piece_model`` is the content of a public SentencePiece model file.  The
    driver receives one count per language and vocabulary piece, whatever the
    size of the corpus.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    found = piece_counts(docs, piece_model).toPandas()
    languages = sorted(found["lang"].unique())
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    usable = [i for i, _ in enumerate(pieces) if not (tokenizer.is_control(i) or tokenizer.is_byte(i) or tokenizer.is_unknown(i))]
    counts = np.full((len(pieces), len(languages)), SMOOTHING)
    at = pd.Index(languages).get_indexer(found["lang"])
    np.add.at(counts, (found["piece"].to_numpy(), at), found["n"].to_numpy())
    counts = counts[usable]
    return LanguageModel(languages, [pieces[i] for i in usable], np.log(counts / counts.sum(axis=0)))


class Scorer:
    """Log-probabilities of words in each language of a model."""

    def __init__(self, model: LanguageModel):
        self.pieces = Pieces({piece: k for k, piece in enumerate(model.pieces)})
        self.logs = model.log_probabilities
        #: A character outside the vocabulary counts as the rarest piece, in every language alike.
        self.unknown = float(self.logs.min()) if self.logs.size else 0.0

    def words(self, distinct: pa.Array) -> np.ndarray:
        """One row per word, one column per language."""
        out = np.zeros((len(distinct), self.logs.shape[1]))
        for k in range(0, len(distinct), CHUNK):
            cut = parts(pc.binary_join_element_wise("▁", distinct.slice(k, CHUNK), ""), self.pieces)
            of_part = [self._forward(cut.distinct.slice(i, CHUNK)) for i in range(0, len(cut.distinct), CHUNK)]
            for j, column in enumerate(np.concatenate(of_part).T):
                out[k : k + CHUNK, j] = words.sums(column[cut.codes], cut.starts)
        return out

    def _forward(self, some: pa.Array) -> np.ndarray:
        """Sums over all segmentations, kept as logarithms so that no length takes them out of range."""
        lattice = Lattice(some, self.pieces)
        # Arcs reach no further than the longest piece, so rows are used in turn.
        rows = max(self.pieces.longest, 1) + 1
        forward = np.full((rows, len(some), self.logs.shape[1]), -np.inf)
        forward[0] = 0
        out = np.zeros(forward.shape[1:])
        for start in range(lattice.longest):
            here, after = forward[start % rows], forward[(start + 1) % rows]
            for end, which, numbers in lattice.arcs(start):
                to = forward[end % rows]
                to[which] = np.logaddexp(to[which], here[which] + self.logs[numbers])
            stuck = np.flatnonzero(after[: lattice.alive[start], 0] == -np.inf)
            after[stuck] = here[stuck] + self.unknown
            done = slice(lattice.alive[start + 1], lattice.alive[start])
            out[lattice.order[done]] = after[done]
            here[: lattice.alive[start]] = -np.inf
        return out


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, judged by ``text`` alone.

    ``score`` is the predicted language's posterior probability, all languages
    being equally likely beforehand.  A text that is null or has no letters, or
    a model without languages, gives ``und`` with score 0.  Columns of ``docs``
    with those names are replaced; ties go to the language first in order.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    keep = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in words.portions(batches, "text"):
            found = letters(batch.column(batch.schema.get_field_index("text")).cast(pa.string()))
            best = np.full(batch.num_rows, len(model.languages))
            sure = np.zeros(batch.num_rows)
            if len(found.codes) and model.languages:
                of_word = scorer.words(found.distinct)
                each = np.stack([words.sums(x[found.codes], found.starts) for x in of_word.T], axis=1)
                some = np.diff(found.starts) > 0
                best[some] = each[some].argmax(axis=1)
                gap = each[some] - each[some].max(axis=1, keepdims=True)
                sure[some] = 1 / np.exp(gap).sum(axis=1)
            columns = [*batch.columns, names.take(pa.array(best)), pa.array(sure)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return keep.mapInArrow(score, extended(keep, "lang_pred string, score double"))
