"""Stateless enrichment: every delivery naming a tracked cashtag, flattened
and sentiment-tagged, appended to a Parquet table.

Each micro-batch is a partition of its own, so a batch replayed after a stop
replaces its rows, and a restart never appends a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickerlens.functions.text import cashtags, tracked
from tickerlens.operators import posts as post_ops
from tickerlens.operators.sentiment import text_scorer
from tickerlens.sources.post_store import STORE_SCHEMA
from tickerlens.sources.upsert import replace_partitions

ENRICHED_COLUMNS = [
    "post_id", "received_at", "user_name", "created_at", "text", "retweet_count",
    "sentiment", "hashtags", "cashtags",
]
TABLE_SCHEMA = StructType([*(STORE_SCHEMA[c] for c in ENRICHED_COLUMNS), StructField("batch", LongType())])


def enrich_deliveries(
    statuses: DataFrame, add_sentiment: Callable[[DataFrame], DataFrame], tags: list[str]
) -> DataFrame:
    """Each delivery that names a tracked tag; ``cashtags`` = tracked, sorted."""
    flat = post_ops.flatten_posts(statuses)
    tagged = flat.withColumn("cashtags", F.array_sort(tracked(cashtags(F.col("text")), tags)))
    return add_sentiment(tagged.filter(F.size("cashtags") > 0)).select(*ENRICHED_COLUMNS)


def start_enrich(
    statuses: DataFrame,
    lexicon: DataFrame,
    tags: list[str],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending enriched deliveries to the table at ``out_path``."""
    add_sentiment = text_scorer(lexicon)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = enrich_deliveries(batch, add_sentiment, tags).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(rows, out_path, "batch")

    writer = statuses.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_enriched(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(out_path).select(*ENRICHED_COLUMNS)
