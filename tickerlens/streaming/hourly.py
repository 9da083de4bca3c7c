"""Continuously counted posts per tracked tag, sentiment and UTC hour.

Two chained streaming queries:

1. ``streaming.dedup`` keeps each post's first-received delivery, tags its
   sentiment and appends it to a table of first deliveries;
2. this module streams that table (a file source: every committed batch of
   query 1 becomes new files) and counts posts in hourly tumbling windows of
   their creation time (of their receipt, if that is earlier), with a
   watermark of ``lateness`` on it, so a post
   first received up to that long after newer posts still counts, and the
   state of an hour is dropped once no accepted post can fall into it.

Query 2 runs in update mode: every micro-batch emits the new totals of the
hours it changed, and ``foreachBatch`` merges them into a table keyed by
(cashtag, timeslice, window, sentiment), partitioned by UTC day.  The merge
replaces totals, so a replayed batch writes the same values again and a
restart from the checkpoints adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions.text import cashtags, tracked
from tickerlens.functions.time import parse_created_at, utc_date
from tickerlens.sources.upsert import upsert
from tickerlens.streaming.dedup import OUTPUT_SCHEMA

RESULT_SCHEMA = "cashtag string, timeslice timestamp, seen timestamp, sentiment string, n bigint, day date"


def first_delivery_stream(spark: SparkSession, first_deliveries_path: str) -> DataFrame:
    """The table written by ``streaming.dedup``, read as a stream."""
    return spark.readStream.schema(OUTPUT_SCHEMA).parquet(first_deliveries_path)


def hourly_counts(first_deliveries: DataFrame, tags: list[str], lateness: str = "7 days") -> DataFrame:
    """The streaming aggregation over first deliveries (before the sink)."""
    timed = first_deliveries.select(
        "text", "sentiment", "received_at", parse_created_at(F.col("created_at")).alias("ts")
    ).filter(F.col("ts").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    # No post is newer than its delivery: a creation time in the future must
    # not move the watermark past the posts that follow.
    pairs = timed.withColumn("event", F.least("ts", "received_at")).withWatermark("event", lateness).select(
        "event",
        hour.alias("timeslice"),
        "sentiment",
        F.explode(tracked(cashtags(F.col("text")), tags)).alias("cashtag"),
    )
    counted = pairs.groupBy(F.window("event", "1 hour").alias("w"), "timeslice", "cashtag", "sentiment").count()
    return counted.select(
        "cashtag", "timeslice", F.col("w.start").alias("seen"), "sentiment", F.col("count").alias("n")
    )


def start_hourly_counts(
    first_deliveries: DataFrame,
    tags: list[str],
    out_path: str,
    checkpoint: str,
    lateness: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting ``first_deliveries``, which carry their ``sentiment``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_date(F.col("timeslice")))
        upsert(rows, out_path, ["cashtag", "timeslice", "seen", "sentiment"], "day", stage_dir=f"{checkpoint}/merges/{batch_id}")

    writer = (
        hourly_counts(first_deliveries, tags, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    counts = spark.read.schema(RESULT_SCHEMA).parquet(out_path)
    return counts.groupBy("cashtag", "timeslice", "sentiment").agg(F.sum("n").alias("n"))
