"""Queries on what followed a signal, a post or a filing, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.config import fresh_dir
from tickerlens.operators import account, direction
from tickerlens.operators.sentiment import text_scorer
from tickerlens.plans.prices import price_index_full_history
from tickerlens.sources.tables import Tables
from tickerlens.streaming.signals import read_signal_changes, start_signal_changes
from tickerlens.streaming.sources import table_stream

DIRECTION_MODEL = "weights array<double>, loss double, n_train bigint, n_test bigint, auc double"


def direction_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes, net sentiment and company screen at each day's end, and whether the next close was higher."""
    tables = Tables(spark, tables_dir)
    statuses = tables.statuses()
    began = statuses.agg(F.min("received_at")).first()[0]
    net = direction.daily_net_sentiment(statuses, text_scorer(tables.sentiment_lexicon()))
    return direction.direction_examples(price_index_full_history(spark, tables_dir), net, tables.filings(), began)


def direction_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains a linear classifier of the next day's direction, saves it, and returns it with its score on later days."""
    path = fresh_dir(spark, "patterns")
    direction.patterns(direction_examples(spark, tables_dir)).write.parquet(path)
    found = direction.train_direction_model(spark.read.parquet(path))
    saved = fresh_dir(spark, "direction-model")
    spark.createDataFrame([found] if found else [], DIRECTION_MODEL).write.parquet(saved)
    return spark.read.schema(DIRECTION_MODEL).parquet(saved)


def stream_signal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a symbol's signal, after the whole table of bars has streamed in."""
    stream = table_stream(spark, Tables(spark, tables_dir).path("daily_bars"), schemas.DAILY_BARS)
    changes = fresh_dir(spark, "signal-changes")
    checkpoint = fresh_dir(spark, "signal-changes-checkpoint")
    start_signal_changes(stream, fresh_dir(spark, "bar-store"), changes, checkpoint).awaitTermination()
    return read_signal_changes(spark, changes)


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What trading on the signal would have made of one unit of money per symbol."""
    return account.signal_backtest(price_index_full_history(spark, tables_dir))
