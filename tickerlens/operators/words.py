"""Tokens, normalised words and the ranked word lists behind word clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.text import clean_token, normalise_word, space_pieces


def sentiment_tokens(slices: DataFrame) -> DataFrame:
    """One row per non-empty space-separated piece of each pair's text.

    ``pos`` is the piece's index in the split, empty pieces counted;
    category C characters become '?'.
    """
    pieces = slices.select(
        "cashtag", "sentiment", "post_id", F.posexplode(space_pieces(F.col("text"))).alias("pos", "piece")
    )
    return pieces.filter(F.length("piece") > 0).select(
        "cashtag", "sentiment", "post_id", F.col("pos").cast("int").alias("pos"), clean_token(F.col("piece")).alias("token")
    )


def clean_stop_words(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words: trimmed, lower-cased, no blanks or ``#`` comments."""
    word = F.lower(F.trim(F.col("word")))
    return (
        stop_words.select(word.alias("word"))
        .filter((F.length("word") > 0) & ~F.col("word").startswith("#"))
        .distinct()
    )


def filter_words(tokens: DataFrame, stop_words: DataFrame, min_len: int = 4) -> DataFrame:
    """Normalise tokens to words; drop short words and stop words.

    The stop list is a small side table; the anti-join lets Spark broadcast
    it when its size estimate allows, and shuffle otherwise.
    """
    words = tokens.select(
        "cashtag", "sentiment", "post_id", "pos", normalise_word(F.col("token")).alias("word")
    ).filter(F.length("word") >= min_len)
    return words.join(clean_stop_words(stop_words), "word", "left_anti").select(
        "cashtag", "sentiment", "post_id", "pos", "word"
    )


def word_frequencies(words: DataFrame, sides=("positive", "negative")) -> DataFrame:
    return (
        words.filter(F.col("sentiment").isin(list(sides)))
        .groupBy("cashtag", "sentiment", "word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def top_words(words: DataFrame, k: int = 600, sides=("positive", "negative")) -> DataFrame:
    """The ``k`` most frequent words per cashtag and side.

    Ties are ranked by word (code point order).  ``row_number() <= k``
    plans with a group limit that trims each task's candidates before the
    shuffle, so a side's whole vocabulary never meets in one task.
    """
    freq = word_frequencies(words, sides)
    w = Window.partitionBy("cashtag", "sentiment").orderBy(F.col("frequency").desc(), F.col("word").asc())
    ranked = freq.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("cashtag", "sentiment", "word", "frequency", "rank")
