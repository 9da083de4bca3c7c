"""Post queries over a folder of tables (``statuses``, ``sentiment_lexicon``,
``stop_words``).

Every query starts from the current delivery of each post id.  Only the
columns a query needs are carried through the dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.config import fresh_dir
from tickerlens.functions.time import parse_created_at
from tickerlens.operators import approx
from tickerlens.operators import language as lang_ops
from tickerlens.operators import market
from tickerlens.operators import posts as post_ops
from tickerlens.operators import sentiment as sent
from tickerlens.operators import words as word_ops
from tickerlens.operators.sentiment_model import apply_sentiment_model, train_sentiment_model
from tickerlens.plans.prices import current_bars
from tickerlens.sources.exports import lines, write_lines
from tickerlens.sources.tables import Tables

# The cashtags the reports follow and the report range (UTC, end exclusive).
TRACKED_TAGS = ["$ZORB", "$KVLT", "$QNTA", "$MRLX", "$VEXA"]
REPORT_START = "2023-11-01 00:00:00"
REPORT_END = "2023-11-11 00:00:00"
TOP_K = 600


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).statuses()


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sentiment_lexicon()


def current_posts(spark: SparkSession, tables_dir: str, with_user: bool = False) -> DataFrame:
    """Current posts with post time, text, retweets and sentiment."""
    cols = ["created_at", "text", "retweet_count"] + (["user"] if with_user else [])
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", *cols, "received_at"])
    posts = latest.select(
        F.col("id").alias("post_id"),
        *([F.col("user.screen_name").alias("user_name")] if with_user else []),
        parse_created_at(F.col("created_at")).alias("created_at"),
        "text",
        "retweet_count",
    )
    return sent.score_sentiment(posts, lexicon(spark, tables_dir)).drop("score")


def report_pairs(spark: SparkSession, tables_dir: str, tags=None, start=REPORT_START, end=REPORT_END, with_user: bool = False) -> DataFrame:
    """(post, tracked tag) pairs with post time in the report range."""
    pairs = post_ops.tagged_pairs(current_posts(spark, tables_dir, with_user), tags or TRACKED_TAGS)
    return post_ops.in_report_range(pairs, start, end)


def dedup_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per status id: the latest delivery, all columns unchanged."""
    return post_ops.latest_statuses(statuses(spark, tables_dir)).select(*post_ops.STATUS_COLUMNS)


def parse_created_at_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post id, creation text and its parsed UTC instant."""
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", "created_at", "received_at"])
    return post_ops.post_times(latest)


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = post_ops.latest_statuses(statuses(spark, tables_dir))
    return post_ops.flatten_posts(latest.drop("received_at"))


def track_cashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", "text", "received_at"])
    return post_ops.track_cashtags(latest.withColumnRenamed("id", "post_id"), TRACKED_TAGS)


def score_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", "text", "received_at"])
    posts = latest.select(F.col("id").alias("post_id"), "text")
    return sent.score_sentiment(posts, lexicon(spark, tables_dir)).select("post_id", "score", "sentiment")


def filter_cashtag(spark: SparkSession, tables_dir: str, tag: str = "$ZORB") -> DataFrame:
    posts = post_ops.with_cashtags(current_posts(spark, tables_dir))
    return post_ops.filter_cashtag(posts, tag).select(
        "post_id", "created_at", "text", "retweet_count", "sentiment"
    )


def hourly_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = post_ops.tagged_pairs(current_posts(spark, tables_dir), TRACKED_TAGS)
    return post_ops.hourly_slices(pairs, REPORT_START, REPORT_END)


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.sentiment_counts(hourly_slices(spark, tables_dir))


def sentiment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_ops.sentiment_tokens(report_pairs(spark, tables_dir))


def filter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    stop = Tables(spark, tables_dir).stop_words()
    return word_ops.filter_words(sentiment_tokens(spark, tables_dir), stop)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_ops.top_words(filter_words(spark, tables_dir), TOP_K)


def sentiment_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts as comma-joined lines, written once per tracked tag."""
    rendered = lines(sentiment_counts(spark, tables_dir), ["sentiment", "sentimentcount", "timeslice"])
    path = fresh_dir(spark, "sentiment-lines")
    write_lines(rendered, path, by="cashtag")
    return spark.read.schema("line string, cashtag string").text(path).select("cashtag", "line")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.late_arrivals(statuses(spark, tables_dir))


# ---- language, approximate reports, posts beside prices ---------------------


def build_language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lang_ops.build_language_profiles(Tables(spark, tables_dir).lang_samples())


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", "text", "received_at"])
    posts = latest.select(F.col("id").alias("post_id"), "text")
    return lang_ops.detect_language(posts, build_language_profiles(spark, tables_dir))


def sentiment_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = report_pairs(spark, tables_dir)
    langs = lang_ops.detect_language(pairs.select("post_id", "text").dropDuplicates(["post_id"]), build_language_profiles(spark, tables_dir))
    return (
        pairs.join(langs, "post_id")
        .groupBy("cashtag", "lang", "sentiment")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_words(filter_words(spark, tables_dir), TOP_K)


def approx_hourly_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_hourly_authors(report_pairs(spark, tables_dir, with_user=True))


def approx_retweet_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_retweet_quantiles(report_pairs(spark, tables_dir))


def sentiment_price_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sentiment_price_daily(current_posts(spark, tables_dir), current_bars(spark, tables_dir))


def sentiment_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.sentiment_price_correlation(sentiment_price_daily(spark, tables_dir))


def lexicon_scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts with lexicon score, label and number of lexicon words."""
    latest = post_ops.latest_statuses(statuses(spark, tables_dir), ["id", "text", "received_at"])
    posts = latest.select(F.col("id").alias("post_id"), "text")
    scored = sent.scorer(lexicon(spark, tables_dir))(posts)
    return scored.select("post_id", "text", "score", "lexicon_words", "sentiment")


def model_sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current post labelled by a naive Bayes model trained on the
    posts the lexicon labels clearly."""
    path = fresh_dir(spark, "scored-posts")
    lexicon_scored_posts(spark, tables_dir).write.parquet(path)
    scored = spark.read.parquet(path)
    model = train_sentiment_model(scored)
    return apply_sentiment_model(model, scored)
