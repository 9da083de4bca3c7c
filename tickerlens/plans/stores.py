"""Stored tables, streams and report jobs over a folder of input tables.

Every function here runs a whole job into fresh folders below the shared
work root (``spark.checkpoint.dir``) and returns its result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.config import fresh_dir
from tickerlens.operators import bars as bar_ops
from tickerlens.operators.sentiment import scorer, text_scorer
from tickerlens.plans.posts import REPORT_END, REPORT_START, TOP_K, TRACKED_TAGS
from tickerlens.plans.reports import sentiment_report, word_report
from tickerlens.sources.bar_store import BarStore
from tickerlens.sources.post_store import POST_STORE_COLUMNS, PostStore
from tickerlens.sources.post_versions import PostVersions, sentiment_by_version
from tickerlens.sources.tables import Tables
from tickerlens.streaming.bursts import read_bursts, start_burst_counts
from tickerlens.streaming.dedup import read_deduplicated, start_dedup
from tickerlens.streaming.enrich import read_enriched, start_enrich
from tickerlens.streaming.hourly import first_delivery_stream, read_hourly_counts, start_hourly_counts
from tickerlens.streaming.ingest import start_post_ingest
from tickerlens.streaming.sources import table_stream


def midpoint(df: DataFrame, column: str):
    """The instant halfway between the earliest and latest ``column``; None without rows."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return None if lo is None else lo + (hi - lo) / 2


def merge_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the bar store from deliveries up to a cutoff, merge the rest.

    The cutoff is the middle of the delivery period; the merged store equals
    current bars built from all deliveries at once.
    """
    deliveries = Tables(spark, tables_dir).daily_bars()
    cutoff = midpoint(deliveries, "loaded_at")
    store = BarStore(fresh_dir(spark, "bar-store"))
    store.merge(deliveries.filter(F.col("loaded_at") <= F.lit(cutoff)))
    store.merge(deliveries.filter(F.col("loaded_at") > F.lit(cutoff)))
    return store.current(spark).select(*bar_ops.BAR_COLUMNS)


def post_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store posts delivered up to a cutoff, then merge later deliveries."""
    tables = Tables(spark, tables_dir)
    statuses = tables.statuses()
    add_sentiment = scorer(tables.sentiment_lexicon())
    cutoff = midpoint(statuses, "received_at")
    store = PostStore(fresh_dir(spark, "post-store"))
    store.upsert(statuses.filter(F.col("received_at") <= F.lit(cutoff)), add_sentiment)
    store.upsert(statuses.filter(F.col("received_at") > F.lit(cutoff)), add_sentiment)
    return store.posts(spark)


def ingest_posts(spark: SparkSession, tables_dir: str) -> str:
    """Stream the statuses table into a fresh post store; return its path."""
    store_path = fresh_dir(spark, "post-store")
    query = start_post_ingest(
        table_stream(spark, Tables(spark, tables_dir).path("statuses")),
        Tables(spark, tables_dir).sentiment_lexicon(),
        store_path,
        fresh_dir(spark, "post-ingest-checkpoint"),
    )
    query.awaitTermination()
    return store_path


def post_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post store after the whole statuses table has streamed in."""
    return PostStore(ingest_posts(spark, tables_dir)).posts(spark).select(*POST_STORE_COLUMNS)


def post_sentiment_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the statuses into a post store, then write the hourly
    sentiment lines per tracked tag for the report range."""
    store = ingest_posts(spark, tables_dir)
    return sentiment_report(spark, store, fresh_dir(spark, "sentiment-report"), TRACKED_TAGS, REPORT_START, REPORT_END)


def post_word_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the statuses into a post store, then write the top words per
    tracked tag and side for the report range."""
    store = ingest_posts(spark, tables_dir)
    stop = Tables(spark, tables_dir).stop_words()
    return word_report(spark, store, stop, fresh_dir(spark, "word-report"), TRACKED_TAGS, REPORT_START, REPORT_END, TOP_K)


def stream_enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery naming a tracked tag, enriched, appended to a sink."""
    sink = fresh_dir(spark, "enriched-posts")
    query = start_enrich(
        table_stream(spark, Tables(spark, tables_dir).path("statuses")),
        Tables(spark, tables_dir).sentiment_lexicon(),
        TRACKED_TAGS,
        sink,
        fresh_dir(spark, "enrich-checkpoint"),
    )
    query.awaitTermination()
    return read_enriched(spark, sink)


def stream_dedup_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-received delivery of every post, from the status stream."""
    out = fresh_dir(spark, "first-deliveries")
    query = start_dedup(table_stream(spark, Tables(spark, tables_dir).path("statuses")), out, fresh_dir(spark, "dedup-checkpoint"))
    query.awaitTermination()
    return read_deduplicated(spark, out)


def stream_hourly_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries streamed into hourly windowed counts per tag and sentiment."""
    first = fresh_dir(spark, "first-deliveries")
    start_dedup(
        table_stream(spark, Tables(spark, tables_dir).path("statuses")),
        first,
        fresh_dir(spark, "dedup-checkpoint"),
        add_sentiment=text_scorer(Tables(spark, tables_dir).sentiment_lexicon()),
    ).awaitTermination()
    out = fresh_dir(spark, "hourly-counts")
    query = start_hourly_counts(
        first_delivery_stream(spark, first),
        TRACKED_TAGS,
        out,
        fresh_dir(spark, "hourly-checkpoint"),
    )
    query.awaitTermination()
    return read_hourly_counts(spark, out)


def post_store_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps one version of the post store per day of receipt; returns each one's posts per tag and sentiment."""
    tables = Tables(spark, tables_dir)
    store = PostVersions(fresh_dir(spark, "post-versions"))
    store.merge(tables.statuses(), text_scorer(tables.sentiment_lexicon()))
    return sentiment_by_version(store.history(spark), TRACKED_TAGS)


def stream_post_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours in which a tracked tag was named far more often than in the week before."""
    first, counts = fresh_dir(spark, "first-deliveries"), fresh_dir(spark, "burst-counts")
    statuses = table_stream(spark, Tables(spark, tables_dir).path("statuses"))
    # However late it comes, a later delivery is never taken for the first.
    start_dedup(statuses, first, fresh_dir(spark, "dedup-checkpoint"), retention_days=36_500).awaitTermination()
    start_burst_counts(spark, first, TRACKED_TAGS, counts, fresh_dir(spark, "burst-checkpoint")).awaitTermination()
    return read_bursts(spark, counts)
