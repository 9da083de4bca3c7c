"""Price queries over a folder of tables (``daily_bars.parquet``).

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Bars always pass through ``load_bars`` first: latest
delivery per ``(symbol, trade_date)``, invalid bars dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.config import fresh_dir
from tickerlens.operators import bars as bar_ops
from tickerlens.operators import indicators as ind
from tickerlens.operators import regression as reg
from tickerlens.operators import signals as sig
from tickerlens.operators.preview import preview
from tickerlens.plans import price_jobs
from tickerlens.sources.exports import write_csv
from tickerlens.sources.model_store import ModelStore
from tickerlens.sources.tables import Tables, table_path


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.load_bars(Tables(spark, tables_dir).daily_bars())


def load_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid current bar per symbol and trading day, key checked unique."""
    return bar_ops.checked_unique(current_bars(spark, tables_dir), bar_ops.KEY)


def quarantine_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the keys whose latest delivery fails validation, with the
    reason, to a fresh Parquet table and return it."""
    path = fresh_dir(spark, "quarantine")
    bar_ops.quarantine_bars(Tables(spark, tables_dir).daily_bars()).write.parquet(path)
    return spark.read.parquet(path)


def lagged_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.lagged_close(current_bars(spark, tables_dir))


def rolling_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.rolling_extremes(current_bars(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.moving_average(current_bars(spark, tables_dir))


def trim_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.trim_series(current_bars(spark, tables_dir))


def price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.price_change(current_bars(spark, tables_dir))


def up_down_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.up_down_sums(current_bars(spark, tables_dir))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.rsi(current_bars(spark, tables_dir))


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.momentum(current_bars(spark, tables_dir))


def stochastic_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.stochastic_k(current_bars(spark, tables_dir))


def on_balance_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.on_balance_volume(current_bars(spark, tables_dir))


def obv_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.obv_signal(current_bars(spark, tables_dir))


def ma_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.ma_signal(current_bars(spark, tables_dir))


def indicator_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.indicator_table(current_bars(spark, tables_dir))


def vote_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.vote_signal(current_bars(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: votes, signal and same-day score, 400-row trim."""
    return sig.price_index(current_bars(spark, tables_dir))


def price_index_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.price_index_full_history(current_bars(spark, tables_dir))


def latest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.latest_signals(price_index_full_history(spark, tables_dir))


def daily_signal_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.daily_signal_breadth(price_index_full_history(spark, tables_dir))


def signal_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.signal_scorecard(price_index(spark, tables_dir))


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.training_table(current_bars(spark, tables_dir))


def preview_first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` current bars by symbol, then date."""
    return preview(current_bars(spark, tables_dir), ["symbol", "trade_date"], n)


# ---- model queries -----------------------------------------------------------


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.feature_vectors(sig.training_table(current_bars(spark, tables_dir)))


def train_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.train_regression(feature_vectors(spark, tables_dir))


def staged_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model examples, written once so that fitting and scoring do not both compute them."""
    path = fresh_dir(spark, "examples")
    feature_vectors(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def predict_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example's close beside the one its symbol's fitted model predicts."""
    examples = staged_examples(spark, tables_dir)
    store = ModelStore(fresh_dir(spark, "models"))
    store.save(reg.train_regression(examples))
    return reg.predict_close(examples, store.load(spark))


def price_model_descent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.gradient_descent(feature_vectors(spark, tables_dir))


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the models, save them to a fresh folder and read them back."""
    store = ModelStore(fresh_dir(spark, "models"))
    store.save(train_regression(spark, tables_dir))
    return store.load(spark)


def read_training_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the training table per symbol without a header, read it back."""
    path = fresh_dir(spark, "training-export")
    write_csv(training_table(spark, tables_dir), path, "symbol", ["trade_date"])
    return price_jobs.read_training_export(spark, path)


def price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole prices job into a fresh output folder; returns the index."""
    return price_jobs.price_index_job(
        spark, table_path(tables_dir, "daily_bars"), fresh_dir(spark, "price-index-job")
    )


def model_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices job, then training from its export; returns the saved models."""
    out = fresh_dir(spark, "price-index-job")
    price_jobs.price_index_job(spark, table_path(tables_dir, "daily_bars"), out)
    return price_jobs.model_training_job(
        spark, price_jobs.PriceExports(out).training, fresh_dir(spark, "models")
    )


def model_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices job, training and scoring; returns the written predictions."""
    out = fresh_dir(spark, "price-index-job")
    price_jobs.price_index_job(spark, table_path(tables_dir, "daily_bars"), out)
    training = price_jobs.PriceExports(out).training
    models = fresh_dir(spark, "models")
    price_jobs.model_training_job(spark, training, models)
    return price_jobs.model_scoring_job(spark, training, models, fresh_dir(spark, "predictions"))


def next_day_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals of the uncapped index scored against the next row's move."""
    return sig.next_day_scorecard(price_index_full_history(spark, tables_dir))


def prediction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample error of each symbol's fitted price model."""
    return reg.prediction_error(predict_close(spark, tables_dir))


def model_held_out_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample error: each symbol trained on its earliest 80% of days."""
    return reg.held_out_error(staged_examples(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rejected bars per symbol, month and reason (feed quality)."""
    return bar_ops.quarantine_summary(bar_ops.quarantine_bars(Tables(spark, tables_dir).daily_bars()))
