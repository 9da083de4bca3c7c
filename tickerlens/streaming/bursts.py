"""Bursts: hours in which a tracked tag is named far more often than in the week before.

Two chained streams count posts by hour, as in ``streaming.hourly``: the first
keeps each post's first delivery, the second counts those that arrived within a
week of their creation.  Bursts are windows over the resulting small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions.time import parse_created_at
from tickerlens.streaming.hourly import first_delivery_stream, read_hourly_counts, start_hourly_counts

#: Hours that a busy one is compared with.
WEEK = 168
#: Posts that a busy hour has at least, and how many times the mean of the week before.
LEAST, TIMES = 10, 3


def start_burst_counts(
    spark: SparkSession, first_deliveries_path: str, tags: list[str], out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start counting first deliveries that arrived within a week of their creation, and not before it."""
    first = first_delivery_stream(spark, first_deliveries_path)
    time = parse_created_at(F.col("created_at"))
    timely = F.col("received_at").between(time, time + F.expr(f"INTERVAL {WEEK} HOURS"))
    # Counts here do not tell sentiments apart.
    counted = first.where(timely).withColumn("sentiment", F.lit("any"))
    return start_hourly_counts(counted, tags, out_path, checkpoint, available_now=available_now)


def find_bursts(counts: DataFrame) -> DataFrame:
    """Longest runs of busy hours per tag, from ``cashtag``, ``timeslice`` (start of the hour) and ``n``."""
    hours = counts.select("cashtag", (F.unix_seconds("timeslice") / 3600).cast("long").alias("hour"), "n")
    by_tag = Window.partitionBy("cashtag").orderBy("hour")
    before = F.coalesce(F.sum("n").over(by_tag.rangeBetween(-WEEK, -1)), F.lit(0))
    first = F.min("hour").over(Window.partitionBy("cashtag"))
    busy = (F.col("n") >= LEAST) & (F.col("n") * WEEK >= F.col("before") * TIMES) & (F.col("hour") - F.col("first") >= WEEK)
    found = hours.select("*", before.alias("before"), first.alias("first")).where(busy)
    # Consecutive hours are as far from their row numbers.
    runs = found.withColumn("run", F.col("hour") - F.row_number().over(by_tag))
    return runs.groupBy("cashtag", "run").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("started_at"),
        F.count("*").alias("hours"),
        F.sum("n").alias("n_posts"),
        F.max("n").alias("peak"),
    ).drop("run")


def read_bursts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The bursts so far."""
    return find_bursts(read_hourly_counts(spark, counts_path))
