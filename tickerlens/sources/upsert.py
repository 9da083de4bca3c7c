"""Merge rows into a partitioned Parquet table by key.

Only the partitions the merge affects are read and rewritten, with Spark's
dynamic partition overwrite; the rest of the table is untouched.  Writes
are rebalanced by the partition column, so each partition gets few files
while adaptive execution still splits a partition that holds many rows.  The
merged partitions are first written to a staging folder, so the table is
never read and overwritten by the same job.  Re-running a merge with the same
rows changes nothing.

A stop while partitions are being replaced can leave some of them missing;
the staged copy still holds them.  A merge repeated with the same
``stage_dir`` finds that copy and puts it in place.  Streams name a folder
per micro-batch, so a restart repairs the table before it goes on.  Only one
merge may run on a table at a time.

The partition must be a function of the key (such as a bar's trading month), so
that a stored key can only live in the partitions that new rows fall into.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.config import fresh_dir
from tickerlens.sources.files import finished_writes, is_empty_or_missing


def _partition_filter(values: list, column: str):
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) != len(values):
        cond = cond | F.col(column).isNull()
    return cond


def replace_partitions(merged: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite those partitions of the table that ``merged`` has rows for."""
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)


def upsert(
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_by: str,
    newer: str | None = None,
    stage_dir: str | None = None,
) -> None:
    """Merge ``updates`` (unique on ``keys``) into the table at ``path``.

    A new row replaces the stored row with the same keys; with ``newer``
    set, only when its ``newer`` value is at least the stored one.
    ``stage_dir`` names this merge: repeated after a stop, it finishes what was
    begun.
    """
    spark = updates.sparkSession
    schema = updates.schema
    begun = finished_writes(spark, f"{stage_dir}/*/merged") if stage_dir else []
    if begun:
        replace_partitions(spark.read.schema(schema).parquet(begun[0]), path, partition_by)
        return
    stage = f"{stage_dir}/{uuid.uuid4().hex[:12]}" if stage_dir else fresh_dir(spark, "upsert-stage")
    if is_empty_or_missing(spark, path):
        updates.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
        return
    updates.write.mode("errorifexists").parquet(f"{stage}/updates")
    updates = spark.read.schema(schema).parquet(f"{stage}/updates")
    if updates.isEmpty():
        return
    stored = spark.read.schema(schema).parquet(path)
    # No more values than the table has partitions, all of which Spark's driver
    # lists to plan the scan.
    touched = updates.select(partition_by).distinct().collect()
    current = stored.filter(_partition_filter([r[0] for r in touched], partition_by))
    winners = updates
    if newer:
        old = current.select(*keys, F.col(newer).alias("_stored"))
        winners = (
            updates.join(old, keys, "left")
            .filter(F.col("_stored").isNull() | (F.col(newer) >= F.col("_stored")))
            .drop("_stored")
        )
    kept = current.join(winners.select(*keys), keys, "left_anti")
    merged = kept.unionByName(winners)
    merged.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(
        f"{stage}/merged"
    )
    replace_partitions(spark.read.schema(schema).parquet(f"{stage}/merged"), path, partition_by)
