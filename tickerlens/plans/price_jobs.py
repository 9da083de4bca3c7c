"""Whole price jobs: export the index and training table, train, score.

The jobs take explicit input and output paths.  Outputs are headerless CSV
folders, one per symbol; a job fails rather than writing into an existing
output folder.  Each job returns its written result read back from disk,
so the caller's DataFrame does not carry the job's lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas
from tickerlens.config import fresh_dir
from tickerlens.operators import bars as bar_ops
from tickerlens.operators import regression as reg
from tickerlens.operators.indicators import indicator_frame
from tickerlens.operators.signals import PRICE_INDEX_COLUMNS, TRAINING_COLUMNS, with_signal
from tickerlens.sources.csv_inputs import read_prices_csv
from tickerlens.sources.exports import read_csv_by_position, write_csv
from tickerlens.sources.files import exists
from tickerlens.sources.model_store import ModelStore
from tickerlens.sources.tables import read_daily_bars


@dataclass(frozen=True)
class PriceExports:
    """Folders written by :func:`price_index_job`."""

    root: str

    @property
    def price_index(self) -> str:
        return f"{self.root}/price_index"

    @property
    def training(self) -> str:
        return f"{self.root}/training"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def read_price_index_export(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_by_position(spark, path, schemas.PRICE_INDEX_EXPORT).select(*PRICE_INDEX_COLUMNS)


def read_training_export(spark: SparkSession, path: str) -> DataFrame:
    """The training export, fields bound by position, symbol from the folder."""
    return read_csv_by_position(spark, path, schemas.TRAINING_EXPORT).select(*TRAINING_COLUMNS)


def price_index_job(
    spark: SparkSession,
    bars_path: str,
    out_dir: str,
    stage_dir: str | None = None,
    read: Callable[[SparkSession, str], DataFrame] = read_daily_bars,
) -> DataFrame:
    """Validate bars, then export the price index and training table.

    ``read`` reads the bars at ``bars_path``: Parquet, or headered CSV files
    with ``sources.csv_inputs.read_prices_csv``.

    Writes ``quarantine`` (Parquet, invalid current bars with the reason),
    ``price_index`` and ``training`` (headerless CSV per symbol) below
    ``out_dir``.  The indicator frame is computed once and staged as
    Parquet, and both exports are projections of it.
    """
    out = PriceExports(out_dir)
    if exists(spark, out_dir):
        raise FileExistsError(f"output folder {out_dir} already exists")
    stage = stage_dir or fresh_dir(spark, "price-index-stage")
    latest = bar_ops.latest_deliveries(read(spark, bars_path))
    latest.write.mode("errorifexists").parquet(f"{stage}/latest")
    latest = spark.read.parquet(f"{stage}/latest")
    bar_ops.assert_unique(latest, bar_ops.KEY)
    bar_ops.rejected_bars(latest).write.mode("errorifexists").parquet(out.quarantine)
    bars = bar_ops.valid_bars(latest)

    frame = with_signal(indicator_frame(bars).filter(F.col("i") >= 11))
    keep = sorted(set(PRICE_INDEX_COLUMNS) | set(TRAINING_COLUMNS) | {"i"})
    frame.select(*keep).write.mode("errorifexists").parquet(f"{stage}/frame")
    staged = spark.read.parquet(f"{stage}/frame")
    write_csv(staged.select(*PRICE_INDEX_COLUMNS), out.price_index, "symbol", ["trade_date"])
    write_csv(staged.filter(F.col("i") >= 17).select(*TRAINING_COLUMNS), out.training, "symbol", ["trade_date"])
    return read_price_index_export(spark, out.price_index)


def prediction_job(spark: SparkSession, bars_path: str, out_dir: str) -> DataFrame:
    """From headered price CSV files to predictions: index, training table, models and scores.

    Everything is written below ``out_dir``, which must not exist.  Returns the
    signal, close (``label``) and predicted close of every model example.
    """
    index = price_index_job(spark, bars_path, out_dir, read=read_prices_csv)
    training, models = PriceExports(out_dir).training, f"{out_dir}/models"
    model_training_job(spark, training, models)
    scored = model_scoring_job(spark, training, models, f"{out_dir}/predictions")
    signals = index.select("symbol", "trade_date", "signal")
    return scored.join(signals, ["symbol", "trade_date"]).select("symbol", "trade_date", "signal", "label", "prediction")


def model_training_job(spark: SparkSession, training_path: str, models_path: str) -> DataFrame:
    """Fit one model per symbol from a training export and save the models."""
    examples = reg.feature_vectors(read_training_export(spark, training_path))
    store = ModelStore(models_path)
    store.save(reg.train_regression(examples))
    return store.load(spark)


def model_scoring_job(spark: SparkSession, training_path: str, models_path: str, out_dir: str) -> DataFrame:
    """Score every training example with its symbol's saved model.

    Writes ``(trade_date, label, prediction)`` as headerless CSV per symbol.
    """
    examples = reg.feature_vectors(read_training_export(spark, training_path))
    predictions = reg.predict_close(examples, ModelStore(models_path).load(spark))
    write_csv(predictions, out_dir, "symbol", ["trade_date"])
    return read_csv_by_position(spark, out_dir, schemas.PREDICTION_EXPORT).select(
        "symbol", "trade_date", "label", "prediction"
    )
