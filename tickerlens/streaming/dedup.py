"""Drop repeated deliveries from the status stream, keeping the first.

Each micro-batch keeps, per id, its earliest delivery, then drops ids
already written whose first delivery lies within the retention window
before the batch.  The output is partitioned by the UTC day of
``received_at``, so that look-up reads only the retention window's days.
The input arrives in ``received_at`` order, so the earliest delivery of an
id is always in the first batch that contains it.

Replaying a batch after a failure finds its own rows already written and
adds nothing, and a restart from the checkpoint resumes after the last
committed batch: no row is ever written twice.

The first deliveries can be given their ``sentiment`` on the way, for the
streams that read them; otherwise that column reads as null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tickerlens import schemas
from tickerlens.config import fresh_dir
from tickerlens.functions.time import utc_date
from tickerlens.operators.posts import STATUS_COLUMNS, first_statuses
from tickerlens.sources.files import is_empty_or_missing

OUTPUT_SCHEMA = StructType(
    [*schemas.STATUSES.fields, StructField("sentiment", StringType()), StructField("day", DateType())]
)


def dedup_batch(
    batch: DataFrame,
    out_path: str,
    retention_days: int = 7,
    add_sentiment: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    spark = batch.sparkSession
    stage = fresh_dir(spark, "dedup-stage")
    first = first_statuses(batch).withColumn("day", utc_date(F.col("received_at")))
    first.write.mode("errorifexists").parquet(stage)
    first = spark.read.schema(first.schema).parquet(stage)
    earliest = first.agg(F.min("received_at")).first()[0]
    if earliest is None:
        return
    if not is_empty_or_missing(spark, out_path):
        horizon = (earliest - dt.timedelta(days=retention_days + 1)).date()
        seen = spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).filter(F.col("day") >= F.lit(horizon))
        first = first.join(seen.select("id"), "id", "left_anti")
    columns = [*STATUS_COLUMNS, "day"]
    if add_sentiment:
        first, columns = add_sentiment(first), [*columns, "sentiment"]
    out = first.select(*columns).hint("rebalance", "day")
    out.write.mode("append").partitionBy("day").parquet(out_path)


def start_dedup(
    statuses: DataFrame,
    out_path: str,
    checkpoint: str,
    retention_days: int = 7,
    available_now: bool = True,
    add_sentiment: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start appending first deliveries; ``add_sentiment`` comes from ``operators.sentiment.text_scorer``."""
    writer = statuses.writeStream.foreachBatch(
        lambda batch, batch_id: dedup_batch(batch, out_path, retention_days, add_sentiment)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_deduplicated(spark, out_path: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).select(*STATUS_COLUMNS)
