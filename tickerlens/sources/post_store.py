"""The post store: one current row per post, partitioned by creation day.

Rows hold the flat post record, its sentiment, all its cashtags, the
``received_at`` of the delivery they come from and the UTC creation
``day`` (the partition; null when the creation time is unknown).  Per post,
the delivery received last counts, even when it corrects the creation time and
so moves the post to another day.  Reports read only the days they need.

A merge adds the new states of its posts and rewrites nothing.  An index in hash
buckets says on which day each post is stored, so a merge reads those buckets
that its posts fall into, and no stored post.  Where a post leaves a day, a row
marked ``superseded`` is added there.

The index of a merge is written last.  Readers take only merges whose index is
complete, so they see all of a merge or nothing, and a stopped merge is as if it
had never begun.  States pile up until ``compact`` writes the current ones
together.  Nothing is deleted.  Only one merge or compaction may run at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickerlens.operators import posts as post_ops
from tickerlens.sources.files import finished_writes

STORE_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("user_name", StringType()),
        StructField("created_at", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("text", StringType()),
        StructField("retweet_count", LongType()),
        StructField("sentiment", StringType()),
        StructField("hashtags", ArrayType(StringType())),
        StructField("cashtags", ArrayType(StringType())),
        StructField("received_at", TimestampType()),
        StructField("day", DateType()),
    ]
)
POST_STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields if f.name != "received_at"]
#: A stored state of a post, with the merge it came with.
STATE_SCHEMA = StructType([*STORE_SCHEMA.fields, StructField("superseded", BooleanType()), StructField("merge", StringType())])
INDEX_SCHEMA = StructType(
    [*(STORE_SCHEMA[c] for c in ("post_id", "received_at", "day")), StructField("bucket", IntegerType()), StructField("merge", StringType())]
)
#: Hash buckets of the index; fixed, since stored files are laid out by them.
BUCKETS = 64
#: Name of merges that hold the whole store.
WHOLE = "whole"


def store_rows(statuses: DataFrame, add_sentiment: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Current store rows of a batch of raw status deliveries.

    ``add_sentiment`` comes from ``operators.sentiment.scorer``.
    """
    latest = post_ops.latest_statuses(statuses)
    rows = post_ops.store_rows(post_ops.flatten_posts(latest), add_sentiment)
    return rows.select(*[f.name for f in STORE_SCHEMA.fields])


def _bucket(post_id: str):
    return F.pmod(F.xxhash64(post_id), F.lit(BUCKETS)).cast("int")


class PostStore:
    """The store at ``path``.

    A feed whose creation times never change can pass ``times_may_change=False``:
    merges then need not look up where their posts are stored.
    """

    def __init__(self, path: str, times_may_change: bool = True):
        self.path = path
        self.times_may_change = times_may_change

    def upsert(
        self, statuses: DataFrame, add_sentiment: Callable[[DataFrame], DataFrame], merge_id: str | None = None
    ) -> None:
        """Merge raw status deliveries; the latest ``received_at`` wins.

        A merge whose ``merge_id`` the store already holds is left out.
        """
        spark = statuses.sparkSession
        name = uuid.uuid5(uuid.NAMESPACE_URL, merge_id).hex if merge_id else uuid.uuid4().hex
        if any(f"-{name}-" in merge for merge in self._merges(spark)):
            return
        touched = [r[0] for r in statuses.select(_bucket("id")).distinct().collect()]
        if not touched:
            return
        rows = store_rows(statuses, add_sentiment)
        states = F.array(F.struct("day", F.lit(False).alias("superseded")))
        if self.times_may_change:
            rows = rows.join(self.homes(spark, touched), "post_id", "left")
            rows = rows.where("stored_at is null or received_at >= stored_at")
            moved = F.col("stored") & ~F.col("home").eqNullSafe(F.col("day"))
            left = F.array(F.struct(F.col("home").alias("day"), F.lit(True).alias("superseded")))
            states = F.when(moved, F.concat(states, left)).otherwise(states)
        rest = [c for c in STORE_SCHEMA.fieldNames() if c != "day"]
        self._add(rows.select(*rest, F.inline(states)), name)

    def homes(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """Where the posts of some index buckets are stored: post_id, home (a day), stored_at and stored (true)."""
        index = self._read(spark, "index", INDEX_SCHEMA).where(F.col("bucket").isin(buckets))
        last = F.max_by("day", F.struct("received_at", "merge")).alias("home")
        return index.groupBy("post_id").agg(last, F.max("received_at").alias("stored_at")).withColumn("stored", F.lit(True))

    def compact(self, spark: SparkSession) -> None:
        """Write all current posts together, so that reads and merges need no earlier merge."""
        self._add(self.read(spark).withColumn("superseded", F.lit(False)), WHOLE)

    def read(self, spark: SparkSession, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
        """The stored posts, only days in ``[first_day, last_day]`` if given."""
        df = self._read(spark, "posts", STATE_SCHEMA)
        if first_day is not None:
            df = df.filter(F.col("day") >= F.lit(first_day))
        if last_day is not None:
            df = df.filter(F.col("day") <= F.lit(last_day))
        # One aggregate per column, so that columns nobody asks for are not read.
        order = F.struct("received_at", "merge")
        rest = [c for c in STATE_SCHEMA.fieldNames() if c not in ("post_id", "day", "merge")]
        latest = df.groupBy("post_id", "day").agg(*[F.max_by(c, order).alias(c) for c in rest])
        return latest.where(~F.col("superseded")).select(*STORE_SCHEMA.fieldNames())

    def posts(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select(*POST_STORE_COLUMNS)

    def _merges(self, spark: SparkSession) -> list[str]:
        """Folder names of all complete merges, oldest first."""
        return sorted(folder.rsplit("/", 1)[-1] for folder in finished_writes(spark, f"{self.path}/index/merge=*"))

    def _read(self, spark: SparkSession, part: str, schema: StructType) -> DataFrame:
        merges = self._merges(spark)
        whole = [k for k, merge in enumerate(merges) if f"-{WHOLE}-" in merge]
        folders = [f"{self.path}/{part}/{merge}" for merge in merges[whole[-1] if whole else 0 :]]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.path}/{part}").parquet(*folders)

    def _add(self, states: DataFrame, name: str) -> None:
        spark = states.sparkSession
        merge = f"merge={len(self._merges(spark)):09d}-{name}-{uuid.uuid4().hex[:8]}"
        posts = f"{self.path}/posts/{merge}"
        states.hint("rebalance", "day").write.partitionBy("day").parquet(posts)
        stored = spark.read.schema(StructType(STATE_SCHEMA.fields[:-1])).parquet(posts).where(~F.col("superseded"))
        index = stored.select("post_id", "received_at", "day", _bucket("post_id").alias("bucket"))
        index.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.path}/index/{merge}")
