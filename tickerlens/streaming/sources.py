"""Streaming sources: raw deliveries of statuses or bars landing as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlens import schemas
from tickerlens.sources.files import is_folder


def status_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
    schema: StructType = schemas.STATUSES,
) -> DataFrame:
    """An unbounded frame of deliveries, by default of statuses, landing in ``folder``.

    Files (Parquet, or JSON lines with ``file_format="json"``) are picked
    up in modification order with the fixed ``schema``; ``file_glob``
    restricts which file names count as input.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(folder)


def table_stream(spark: SparkSession, path: str, schema: StructType = schemas.STATUSES) -> DataFrame:
    """A table as a stream: one Parquet file, or a folder to which files are added."""
    if is_folder(spark, path):
        return status_stream(spark, path, schema=schema)
    folder, _, name = path.rstrip("/").rpartition("/")
    return status_stream(spark, folder or ".", name, schema=schema)
