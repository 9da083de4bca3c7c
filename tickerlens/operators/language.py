"""Naive Bayes language detection over character 1-3-grams.

Profiles are learned by a Spark job from labelled samples: per language
``l`` and gram ``g``, ``weight = round(1000 * ln((c(l,g) + 1) / (T(l) + V)))``
with ``c`` the gram's occurrences in ``l``, ``T(l)`` all gram occurrences
of ``l`` and ``V`` the number of distinct grams (add-one smoothing).
Integer weights make every score an exact sum, so ties are real ties.

Detection looks every gram of a post up in the profile table, pivoted to one
row per gram, sums every language's weight and takes the best language, ties to
the smallest code.  A profile of bounded size is sent along with the tasks, which
handle whole batches of posts as arrays; a larger one is joined with the posts'
grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerlens.config import ensure_checkpoint_dir
from tickerlens.functions.shipping import ship_by_value
from tickerlens.functions.text import explode_char_grams

ship_by_value(__name__)

# Profiles of up to this many weights (grams times languages, 8 bytes each) are
# sent to every executor; larger ones are joined by a shuffle.
MAX_SHIPPED_WEIGHTS = 1_000_000
# Texts handled at once in a task.
PORTION = 2_000
UNKNOWN = "unknown"


def gram_code(gram: str) -> int:
    """A gram of one to three characters as a number: 21 bits for each, none of them 0."""
    code = 0
    for c in gram:
        code = code << 21 | ord(c) + 1
    return code


def gram_text(code: int) -> str:
    """The gram with this code."""
    return (gram_text(code >> 21) if code >> 21 else "") + chr((code & 0x1FFFFF) - 1)


def gram_codes(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For grams of one, two and three characters: the codes of all texts' grams, and where each text's begin and end."""
    chars = np.frombuffer("".join(x or "" for x in texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    place = np.arange(len(chars)) - np.repeat(ends[:-1], sizes)
    pairs = chars[:-1] << 21 | chars[1:]
    triples = chars[:-2] << 42 | pairs[1:]
    # Runs that would reach into the text before are left out.
    codes = [chars, pairs[place[1:] >= 1], triples[place[2:] >= 2]]
    return [(c, np.concatenate([[0], np.cumsum(place >= k)])[ends]) for k, c in enumerate(codes)]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a language and a lower-cased text to ``lang``, ``gram`` and ``c``, its occurrences in some of the texts."""
    for batch in batches:
        for first in range(0, len(batch), PORTION):
            langs, texts = batch.slice(first, PORTION).columns
            for lang in langs.unique():
                codes = np.concatenate([c for c, _ in gram_codes(texts.filter(pc.equal(langs, lang)))])
                distinct, n = np.unique(codes, return_counts=True)
                grams = pa.array([gram_text(c) for c in distinct.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(n), pa.string()), grams, pa.array(n, pa.int64())], ["lang", "gram", "c"])


def summed_weights(texts: pa.Array, grams: pd.Index, weights: np.ndarray) -> list[pa.Array]:
    """Per language, each text's summed weight; null when none of its grams is known.

    ``grams`` holds gram codes, ``weights`` a row per language with one column
    per gram and a last one of zeros.
    """
    found = [(grams.get_indexer(codes), starts) for codes, starts in gram_codes(texts)]

    def per_text(values: list[np.ndarray]) -> np.ndarray:
        sums = [np.concatenate([[0], np.cumsum(v, dtype=np.int64)])[at] for v, (_, at) in zip(values, found, strict=True)]
        return np.diff(sum(sums))

    unknown = per_text([f >= 0 for f, _ in found]) == 0
    return [pa.array(per_text([w[f] for f, _ in found]), mask=unknown) for w in weights]


def build_language_profiles(samples: DataFrame) -> DataFrame:
    """``(lang, gram, weight)`` for every language seen and every known gram."""
    labelled = samples.filter(F.col("lang").isNotNull()).dropDuplicates(["sample_id"])
    grams = labelled.select("lang", F.lower("text")).mapInArrow(count_grams, "lang string, gram string, c long")
    # The counts feed four consumers (vocabulary size, language list,
    # totals, weights): checkpoint them once instead of recomputing.
    ensure_checkpoint_dir(samples.sparkSession)
    counts = grams.groupBy("lang", "gram").agg(F.sum("c").alias("c")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    langs = [r.lang for r in totals.select("lang").collect()]
    vocab = counts.select("gram").distinct()
    v = vocab.count()
    grid = vocab.withColumn("lang", F.explode(F.array(*[F.lit(x) for x in sorted(langs)])))
    joined = grid.join(counts, ["lang", "gram"], "left").join(totals, "lang")
    ratio = (F.coalesce(F.col("c"), F.lit(0)) + 1).cast("double") / (F.col("total") + F.lit(v)).cast("double")
    return joined.select("lang", "gram", F.round(F.log(ratio) * 1000).cast("long").alias("weight"))


def wide_profiles(profiles: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per gram with a weight column ``w0, w1, ...`` per language.

    Returns the table and the language codes in column order (sorted).
    """
    langs = sorted(r.lang for r in profiles.select("lang").distinct().collect())
    wide = profiles.groupBy("gram").pivot("lang", langs).agg(F.first("weight"))
    return wide.select("gram", *[F.col(f"`{l}`").alias(f"w{i}") for i, l in enumerate(langs)]), langs


def language_scores(posts: DataFrame, profiles: DataFrame, key: str = "post_id", text: str = "text") -> tuple[DataFrame, list[str]]:
    """Per post, the summed weight of every language (``s0, s1, ...``);
    all null when none of its grams is known."""
    ensure_checkpoint_dir(profiles.sparkSession)
    wide, langs = wide_profiles(profiles.checkpoint())
    wide = wide.checkpoint()
    most = MAX_SHIPPED_WEIGHTS // max(len(langs), 1)
    if wide.limit(most + 1).count() <= most:
        scores = _scores_by_batch(posts.select(key, F.lower(text)), wide, len(langs))
    else:
        scores = explode_char_grams(posts, [key], text).join(wide.hint("merge"), "gram", "left").drop("gram")
        scores = scores.withColumnsRenamed({f"w{i}": f"s{i}" for i in range(len(langs))})
    return scores.groupBy(key).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(langs))]), langs


def _scores_by_batch(posts: DataFrame, wide: DataFrame, n_langs: int) -> DataFrame:
    """Scores of rows of a key and a lower-cased text, with a profile small enough for every task."""
    table = wide.where(F.length("gram").between(1, 3)).toArrow()
    codes = np.array([gram_code(g) for g in table["gram"].to_pylist()], np.int64)
    columns = [pc.fill_null(table[f"w{i}"], 0).to_numpy() for i in range(n_langs)]
    weights = np.array([np.append(c, 0) for c in columns], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = pd.Index(codes)
        for batch in batches:
            for first in range(0, len(batch), PORTION):
                some = batch.slice(first, PORTION)
                yield pa.RecordBatch.from_arrays([some.column(0), *summed_weights(some.column(1), grams, weights)], names)

    key = posts.schema[0]
    schema = StructType([key, *(StructField(f"s{i}", LongType()) for i in range(n_langs))])
    names = schema.names
    return posts.mapInArrow(run, schema)


def detect_language(posts: DataFrame, profiles: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """``(key, lang)``: the best-scoring language, or ``unknown``.

    Ties go to the smallest language code.
    """
    scores, langs = language_scores(posts, profiles, key, text)
    ranked = F.sort_array(
        F.array(*[F.struct((-F.col(f"s{i}")).alias("neg_score"), F.lit(l).alias("lang")) for i, l in enumerate(langs)])
    )
    best = F.when(F.col("s0").isNotNull(), ranked[0]["lang"]).otherwise(F.lit(UNKNOWN))
    return scores.select(key, best.alias("lang"))
