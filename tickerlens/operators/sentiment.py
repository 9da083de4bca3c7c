"""Lexicon sentiment: sum of word weights over the letter runs of a text.

Small lexicons (the usual case: tens to a few thousand words) are inlined
as a map literal after a size check, and scoring is a per-row higher-order
function with no join and no shuffle; it works the same on streaming
frames.  Larger lexicons are scored with an explode and an equi-join on the
word, which Spark broadcasts only when the lexicon's size estimate is under
its broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import letter_runs

# Largest lexicon inlined into the query plan as a map literal.
MAX_INLINE_WORDS = 20_000


def lexicon_map(lexicon: DataFrame, limit: int = MAX_INLINE_WORDS) -> Column | None:
    """The lexicon as a ``map<string,int>`` literal, or None if it is larger
    than ``limit`` words (then use :func:`score_by_join`)."""
    head = lexicon.select("word", "weight").limit(limit + 1).collect()
    if len(head) > limit:
        return None
    if not head:
        return F.create_map().cast("map<string,int>")
    keys = F.array(*[F.lit(r.word) for r in head])
    values = F.array(*[F.lit(int(r.weight)) for r in head])
    return F.map_from_arrays(keys, values)


def score(text: Column, weights: Column) -> Column:
    """Sum of lexicon weights over the letter runs of ``text``; 0 for null."""
    total = F.aggregate(
        letter_runs(text),
        F.lit(0),
        lambda acc, w: acc + F.coalesce(F.try_element_at(weights, w), F.lit(0)),
    )
    return F.coalesce(total, F.lit(0)).cast("int")


def lexicon_hits(text: Column, weights: Column) -> Column:
    """How many letter runs of ``text`` are lexicon words."""
    hits = F.aggregate(
        letter_runs(text),
        F.lit(0),
        lambda acc, w: acc + F.when(F.try_element_at(weights, w).isNotNull(), 1).otherwise(0),
    )
    return F.coalesce(hits, F.lit(0))


def label(score_col: Column) -> Column:
    return (
        F.when(score_col > 0, F.lit("positive"))
        .when(score_col < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def score_by_join(
    posts: DataFrame, lexicon: DataFrame, key: str = "post_id", text: str = "text", hits: str = "lexicon_words"
) -> DataFrame:
    """Add ``score``, ``sentiment`` and the number of lexicon words with a join on the word.

    Works for a lexicon of any size; ``key`` is unique in ``posts``.
    """
    words = posts.select(key, F.explode(letter_runs(F.col(text))).alias("word"))
    sums = words.join(lexicon.select("word", "weight"), "word").groupBy(key).agg(
        F.sum("weight").cast("int").alias("score"), F.count("*").cast("int").alias(hits)
    )
    sums = sums.withColumnRenamed(key, "_key")
    scored = posts.join(sums, posts[key].eqNullSafe(sums["_key"]), "left").drop("_key")
    scored = scored.fillna(0, ["score", hits])
    return scored.withColumn("sentiment", label(F.col("score")))


def scorer(
    lexicon: DataFrame, key: str = "post_id", text: str = "text", hits: str = "lexicon_words"
) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``score``, ``sentiment`` and the number of lexicon words to posts.

    It serves any number of batches: a small lexicon is read once, here, and a
    larger one is joined with each batch.  ``key`` is unique in a batch.
    """
    weights = lexicon_map(lexicon)
    if weights is None:
        return lambda posts: score_by_join(posts, lexicon, key, text, hits)
    total, found = score(F.col(text), weights), lexicon_hits(F.col(text), weights)
    return lambda posts: posts.withColumns({"score": total, hits: found}).withColumn("sentiment", label(F.col("score")))


def score_sentiment(posts: DataFrame, lexicon: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """Add ``score`` (int) and ``sentiment`` (positive/negative/neutral)."""
    return scorer(lexicon, key, text, "_hits")(posts).drop("_hits")


def text_scorer(lexicon: DataFrame, text: str = "text") -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``sentiment`` to rows that need no unique key.

    A lexicon too large to inline is joined with the distinct texts of a batch.
    """
    weights = lexicon_map(lexicon)
    if weights is not None:
        return lambda rows: rows.withColumn("sentiment", label(score(F.col(text), weights)))

    def by_join(rows: DataFrame) -> DataFrame:
        scored = score_by_join(rows.select(text).distinct(), lexicon, text, text)
        scored = scored.select(F.col(text).alias("_text"), "sentiment")
        return rows.join(scored, rows[text].eqNullSafe(scored["_text"]), "left").drop("_text")

    return by_join
