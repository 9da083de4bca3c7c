"""Readers for the input tables, always with a fixed schema.

Each reader takes the path of one Parquet table (a file or a folder of
files).  ``table_path`` builds that path from a folder holding one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Raw bar deliveries: repeats and corrections included."""
    return _read(spark, path, schemas.DAILY_BARS)


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Raw annual filings: amendments and repeats included."""
    return _read(spark, path, schemas.FILINGS)


def read_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Raw status deliveries as the feed sent them."""
    return _read(spark, path, schemas.STATUSES)


def read_sentiment_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SENTIMENT_LEXICON)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.STOP_WORDS)


def read_lang_samples(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.LANG_SAMPLES)


def read_sentiment_samples(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SENTIMENT_SAMPLES)


class Tables:
    """The input tables of one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def daily_bars(self) -> DataFrame:
        return read_daily_bars(self.spark, self.path("daily_bars"))

    def filings(self) -> DataFrame:
        return read_filings(self.spark, self.path("filings"))

    def statuses(self) -> DataFrame:
        return read_statuses(self.spark, self.path("statuses"))

    def sentiment_lexicon(self) -> DataFrame:
        return read_sentiment_lexicon(self.spark, self.path("sentiment_lexicon"))

    def stop_words(self) -> DataFrame:
        return read_stop_words(self.spark, self.path("stop_words"))

    def lang_samples(self) -> DataFrame:
        return read_lang_samples(self.spark, self.path("lang_samples"))

    def sentiment_samples(self) -> DataFrame:
        return read_sentiment_samples(self.spark, self.path("sentiment_samples"))
