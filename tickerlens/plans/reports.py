"""Report jobs over the post store: hourly sentiment lines and word lists.

Both read only the store's days that overlap the report range (partition
pruning on ``day``), then apply the exact time range.  All tracked tags are
handled in one pass and written once per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tickerlens.functions.time import in_range, utc_day_bounds
from tickerlens.operators import posts as post_ops
from tickerlens.operators import words as word_ops
from tickerlens.sources.exports import lines, read_csv_by_position, write_csv, write_lines
from tickerlens.sources.post_store import PostStore

# Fields of the ranked-word export after the cashtag folder.
RANKED_FIELDS = StructType(
    [
        StructField("sentiment", StringType()),
        StructField("word", StringType()),
        StructField("frequency", LongType()),
        StructField("rank", IntegerType()),
    ]
)


def store_pairs(spark: SparkSession, store_path: str, tags: list[str], start, end) -> DataFrame:
    """(post, tracked tag) pairs of stored posts created in ``[start, end)``."""
    first_day, last_day = utc_day_bounds(start, end)
    posts = PostStore(store_path).read(spark, first_day, last_day)
    posts = posts.filter(in_range(F.col("created_at"), start, end))
    return post_ops.tagged_pairs(posts, tags, tag_col="cashtags")


def sentiment_report(spark: SparkSession, store_path: str, out_dir: str, tags: list[str], start, end) -> DataFrame:
    """Hourly counts per tag, written as ``sentiment,count,hour`` lines per tag."""
    pairs = store_pairs(spark, store_path, tags, start, end)
    counts = post_ops.sentiment_counts(post_ops.hourly_slices(pairs, start, end))
    write_lines(lines(counts, ["sentiment", "sentimentcount", "timeslice"]), out_dir, by="cashtag")
    back = spark.read.schema("line string, cashtag string").text(out_dir)
    parts = F.split("line", ",", 3)
    return back.select(
        "cashtag",
        parts[0].alias("sentiment"),
        parts[1].cast("long").alias("sentimentcount"),
        parts[2].alias("timeslice"),
    )


def word_report(
    spark: SparkSession,
    store_path: str,
    stop_words: DataFrame,
    out_dir: str,
    tags: list[str],
    start,
    end,
    k: int = 600,
) -> DataFrame:
    """Top ``k`` words per tag for positive and negative posts, per-tag CSV."""
    pairs = store_pairs(spark, store_path, tags, start, end)
    words = word_ops.filter_words(word_ops.sentiment_tokens(pairs), stop_words)
    ranked = word_ops.top_words(words, k)
    write_csv(ranked, out_dir, "cashtag", ["sentiment", "rank"])
    return read_csv_by_position(
        spark, out_dir, RANKED_FIELDS, "cashtag"
    ).select("cashtag", "sentiment", "word", "frequency", "rank")
