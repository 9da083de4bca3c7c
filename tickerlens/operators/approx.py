"""Approximate reports over (post, tracked tag) pairs.

Distinct authors use a HyperLogLog sketch (``hll_sketch_agg``) and
retweet quantiles the Greenwald-Khanna sketch (``percentile_approx``):
both are mergeable aggregates, so each task sketches its rows and only the
sketches are shuffled.  Word counts need no sketch: the exact count per
(tag, side, word) already combines map-side, so the approximate word list
is the exact one, which meets any error allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.time import utc_hour_text
from tickerlens.operators.words import top_words


def approx_top_words(words: DataFrame, k: int = 600) -> DataFrame:
    """Up to ``k`` most frequent words per tag and side, with frequencies."""
    return top_words(words, k).select("cashtag", "sentiment", "word", "frequency")


def approx_hourly_authors(pairs: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct authors per tag and UTC hour (2 ** ``precision``
    registers: nearly exact for small groups, within about 2% for large ones)."""
    return (
        pairs.filter(F.col("user_name").isNotNull())
        .groupBy("cashtag", utc_hour_text(F.col("created_at")).alias("timeslice"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", precision)).alias("authors"))
    )


def approx_retweet_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile retweet counts per tag (rank error
    at most ``n / accuracy``)."""
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    agg = (
        pairs.filter(F.col("retweet_count").isNotNull())
        .groupBy("cashtag")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select(
        "cashtag", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
