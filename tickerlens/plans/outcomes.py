"""Queries that measure and forecast, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.config import fresh_dir
from tickerlens.operators import forecast, outcomes
from tickerlens.operators.label_quality import label_quality
from tickerlens.operators.sentiment import text_scorer
from tickerlens.plans.prices import current_bars
from tickerlens.sources.tables import Tables


def market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every share beside the mean of all shares' daily moves."""
    return outcomes.market_comparison(current_bars(spark, tables_dir))


def author_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each author's posts called a share's next trading day."""
    tables = Tables(spark, tables_dir)
    add_sentiment = text_scorer(tables.sentiment_lexicon())
    return outcomes.author_track_record(tables.statuses(), current_bars(spark, tables_dir), add_sentiment)


def screen_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How shares fared in the year after their companies were screened."""
    return outcomes.screen_outcomes(Tables(spark, tables_dir).filings(), current_bars(spark, tables_dir))


def price_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits a model per share, saves the models, and returns their errors and the next five closes."""
    path = fresh_dir(spark, "forecasts")
    forecast.forecasts(current_bars(spark, tables_dir)).write.parquet(path)
    return spark.read.schema(forecast.FORECAST).parquet(path).drop("weights")


def sentiment_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the trained model and of the lexicon with labels given by hand."""
    tables = Tables(spark, tables_dir)
    return label_quality(tables.sentiment_samples(), text_scorer(tables.sentiment_lexicon()))
