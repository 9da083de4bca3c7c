"""A post store that keeps every day's version readable.

Each UTC day of receipt makes one version: all posts received by its end, each by
its latest delivery until then.  Only posts that a day adds or changes are stored
with it, so unchanged posts are stored once, and a merge never reads the store.
A version is put together when it is read.

A merge writes a folder of its own.  Readers take only folders that Spark has
marked complete, which happens last, so they see all of a merge or nothing.
Days up to the last stored one are closed: merging them again changes nothing.
Only one merge may run at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickerlens.functions.time import utc_date
from tickerlens.operators import posts as post_ops
from tickerlens.sources.files import finished_writes
from tickerlens.sources.post_store import POST_STORE_COLUMNS, STORE_SCHEMA

SCHEMA = StructType([*STORE_SCHEMA.fields, StructField("version", DateType())])


class PostVersions:
    """The store at ``path``; a version is the date of its last deliveries."""

    def __init__(self, path: str):
        self.path = path

    def merge(self, statuses: DataFrame, add_sentiment: Callable[[DataFrame], DataFrame]) -> None:
        """Add one version for each later day on which ``statuses`` were received, whole days at a time.

        ``add_sentiment`` comes from ``operators.sentiment.text_scorer``.
        """
        dated = statuses.withColumn("version", utc_date(F.col("received_at")))
        stored = self.history(statuses.sparkSession).agg(F.max("version")).first()[0]
        if stored is not None:
            dated = dated.where(F.col("version") > F.lit(stored))
        columns = [c for c in post_ops.STATUS_COLUMNS if c not in ("id", "received_at")]
        latest = dated.groupBy("id", "version").agg(
            F.max_by(F.struct(*columns), "received_at").alias("s"), F.max("received_at").alias("received_at")
        )
        latest = latest.select("id", "version", "received_at", "s.*")
        flat = post_ops.flatten_posts(latest, ["received_at", "version"])
        rows = post_ops.store_rows(flat, add_sentiment).select(*SCHEMA.fieldNames())
        rows.hint("rebalance", "version").write.partitionBy("version").parquet(f"{self.path}/merge={uuid.uuid4().hex}")

    def history(self, spark: SparkSession) -> DataFrame:
        """Every stored state of a post, with the ``version`` that it came with."""
        folders = finished_writes(spark, f"{self.path}/merge=*")
        if not folders:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).option("basePath", self.path).parquet(*folders).select(*SCHEMA.fieldNames())

    def read(self, spark: SparkSession, version: dt.date) -> DataFrame:
        """The whole store as it was at the end of a day."""
        known = self.history(spark).where(F.col("version") <= F.lit(version))
        rest = [c for c in POST_STORE_COLUMNS if c != "post_id"]
        latest = known.groupBy("post_id").agg(F.max_by(F.struct(*rest), "version").alias("s"))
        return latest.select("post_id", "s.*")


def sentiment_by_version(history: DataFrame, tags: list[str]) -> DataFrame:
    """Posts and retweets in every version, per tracked tag and sentiment.

    A post's state adds to the counts from its version on and is taken off when
    the next one replaces it.  So each state is read once, not once per version.
    """
    until = F.lead("version").over(Window.partitionBy("post_id").orderBy("version"))
    states = history.select("version", until.alias("until"), "sentiment", F.coalesce("retweet_count", F.lit(0)).alias("retweets"), "cashtags")
    tagged = post_ops.tagged_pairs(states, tags, "cashtags")
    key = ["cashtag", "sentiment"]
    begun = tagged.select("version", *key, F.lit(1).alias("n"), "retweets")
    ended = tagged.where("until is not null").select(F.col("until").alias("version"), *key, F.lit(-1).alias("n"), -F.col("retweets"))
    changes = begun.unionAll(ended).groupBy("version", *key).agg(F.sum("n").alias("n"), F.sum("retweets").alias("retweets"))
    # Days on which a count did not change have it too.
    days = F.array_sort(F.collect_set("version")).alias("versions")
    every = changes.select(*key).distinct().join(F.broadcast(history.agg(days)), F.lit(True)).select(*key, F.explode("versions").alias("version"))
    so_far = Window.partitionBy(*key).orderBy("version")
    totals = every.join(changes, ["version", *key], "left").select(
        "version", *key, F.sum("n").over(so_far).alias("n"), F.sum("retweets").over(so_far).alias("retweets")
    )
    return totals.where("n > 0")
