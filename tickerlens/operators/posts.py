"""Social posts: dedup, flattening, cashtags, report slices and counts.

A status can be delivered more than once: exact repeats, and re-deliveries
of the same id later with a higher retweet count.  The current post is the
delivery with the latest ``received_at``; deliveries with equal id and
``received_at`` are copies.  The dedup is one aggregation by id that keeps
the latest delivery; copies collapse in the map-side partial aggregate, so
a burst of repeats never reaches a single task whole.  Callers select only
the columns they need before it, so the shuffle carries no unused text.

All per-row work (parsing, cashtags, flattening) is stateless and serves
batch and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import cashtags, tracked
from tickerlens.functions.time import in_range, parse_created_at, utc_date, utc_hour_text

STATUS_COLUMNS = [
    "id", "created_at", "text", "retweet_count", "user", "geo", "hashtag_entities", "received_at",
]
POST_COLUMNS = [
    "post_id", "user_name", "created_at", "latitude", "longitude", "text", "retweet_count", "hashtags",
]


def latest_statuses(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status id: its delivery with the latest ``received_at``."""
    cols = [c for c in (columns or STATUS_COLUMNS) if c not in ("id", "received_at")]
    latest = statuses.groupBy("id").agg(
        F.max_by(F.struct(*cols), "received_at").alias("s"), F.max("received_at").alias("received_at")
    )
    return latest.select("id", *[F.col(f"s.{c}").alias(c) for c in cols], "received_at")


def first_statuses(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status id: its delivery with the earliest ``received_at``."""
    cols = [c for c in (columns or STATUS_COLUMNS) if c not in ("id", "received_at")]
    first = statuses.groupBy("id").agg(
        F.min_by(F.struct(*cols), "received_at").alias("s"), F.min("received_at").alias("received_at")
    )
    return first.select("id", *[F.col(f"s.{c}").alias(c) for c in cols], "received_at")


def post_times(statuses: DataFrame) -> DataFrame:
    """``id``, the creation text as given and its parsed UTC instant ``ts``."""
    return statuses.select("id", "created_at", parse_created_at(F.col("created_at")).alias("ts"))


def flatten_posts(statuses: DataFrame, keep: Sequence[str] = ("received_at",)) -> DataFrame:
    """The flat post record of each status row (stateless), and those columns of ``keep`` that it has."""
    return statuses.select(
        F.col("id").alias("post_id"),
        F.col("user.screen_name").alias("user_name"),
        parse_created_at(F.col("created_at")).alias("created_at"),
        F.col("geo.latitude").alias("latitude"),
        F.col("geo.longitude").alias("longitude"),
        "text",
        "retweet_count",
        F.coalesce(
            F.transform("hashtag_entities", lambda h: h["text"]), F.array().cast("array<string>")
        ).alias("hashtags"),
        *[c for c in keep if c in statuses.columns],
    )


def with_cashtags(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.withColumn("cashtags", cashtags(F.col(text)))


def track_cashtags(posts: DataFrame, tags: list[str], key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per (post, tracked tag) the post mentions."""
    return posts.select(key, F.explode(tracked(cashtags(F.col(text)), tags)).alias("cashtag"))


def tagged_pairs(posts: DataFrame, tags: list[str], tag_col: str | None = None) -> DataFrame:
    """Explode each post into one row per tracked tag it mentions.

    ``tag_col`` names an existing array of cashtags; otherwise they are
    extracted from ``text``.
    """
    tags_of = F.col(tag_col) if tag_col else cashtags(F.col("text"))
    return posts.withColumn("cashtag", F.explode(tracked(tags_of, tags)))


def in_report_range(pairs: DataFrame, start, end, ts: str = "created_at") -> DataFrame:
    return pairs.filter(in_range(F.col(ts), start, end))


def hourly_slices(pairs: DataFrame, start, end) -> DataFrame:
    """Pairs with post time in ``[start, end)``, stamped with the UTC hour."""
    return in_report_range(pairs, start, end).select(
        "cashtag", "post_id", "created_at", "text", "retweet_count", "sentiment",
        utc_hour_text(F.col("created_at")).alias("timeslice"),
    )


def sentiment_counts(slices: DataFrame) -> DataFrame:
    """Pairs per (cashtag, sentiment, hour); empty hours are absent."""
    return slices.groupBy("cashtag", "sentiment", "timeslice").agg(
        F.count(F.lit(1)).alias("sentimentcount")
    ).select("cashtag", "sentiment", "sentimentcount", "timeslice")


def filter_cashtag(posts: DataFrame, tag: str, tag_col: str = "cashtags") -> DataFrame:
    """Posts whose cashtags include ``tag`` (compared upper-cased)."""
    return posts.filter(F.array_contains(F.col(tag_col), tag.upper()))


def late_arrivals(statuses: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Posts first received more than ``lateness_seconds`` after creation.

    Deliveries may disagree on the creation time: the latest that has one decides.
    """
    time = parse_created_at(F.col("created_at"))
    first = statuses.groupBy("id").agg(
        F.min("received_at").alias("first_received_at"),
        F.max_by(time, F.when(time.isNotNull(), F.col("received_at"))).alias("created_at"),
    )
    delay_us = F.unix_micros("first_received_at") - F.unix_micros("created_at")
    return first.filter(delay_us > lateness_seconds * 1_000_000).select(
        F.col("id").alias("post_id"),
        "created_at",
        "first_received_at",
        F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"),
    )


def store_rows(posts: DataFrame, add_sentiment: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Flat posts plus sentiment, all cashtags and the UTC creation day."""
    with_tags = add_sentiment(posts).withColumn("cashtags", cashtags(F.col("text")))
    return with_tags.withColumn("day", utc_date(F.col("created_at")))
