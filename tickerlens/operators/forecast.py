"""Forecasts of closes: an autoregressive model of each share's daily moves.

A move is the logarithm of close over previous close.  Each symbol is fitted by
one ``applyInPandas`` call on its own examples, at most one per trading day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.shipping import ship_by_value
from tickerlens.operators.indicators import by_symbol

ship_by_value(__name__)

#: Previous moves that a prediction uses, fewest examples of a symbol, and closes forecast.
LAGS, LEAST, AHEAD = 5, 50, 5
TRAIN_SHARE = 0.8
FORECAST = "symbol string, n_examples bigint, error double, naive_error double, forecast array<double>, weights array<double>"


def lagged_moves(bars: DataFrame) -> DataFrame:
    """``x``: each day's move and the ``LAGS`` before it, latest first, where all exist; and the day's ``close``."""
    w = by_symbol()
    close = F.col("close").cast("double")
    moves = bars.select("symbol", "trade_date", close.alias("close"), F.log(close / F.lag(close).over(w)).alias("move"))
    x = F.array(*[F.lag("move", k).over(w) for k in range(LAGS + 1)])
    return moves.select("symbol", "trade_date", "close", x.alias("x")).where(F.forall("x", lambda v: v.isNotNull()))


def _fit(moves: np.ndarray) -> np.ndarray:
    """Weights of the constant and the previous moves: least squares, of least norm."""
    inputs = np.concatenate([np.ones((len(moves), 1)), moves[:, 1:]], axis=1)
    return np.linalg.lstsq(inputs, moves[:, 0], rcond=None)[0]


def _forecast(rows: pd.DataFrame) -> pd.DataFrame:
    if len(rows) < LEAST:
        return pd.DataFrame(columns=["symbol", "n_examples", "error", "naive_error", "forecast", "weights"])
    rows = rows.sort_values("trade_date")
    moves = np.vstack(rows["x"].to_numpy())
    first = int(len(moves) * TRAIN_SHARE)
    later = moves[first:]
    early = _fit(moves[:first])
    error = later[:, 0] - early[0] - later[:, 1:] @ early[1:]
    weights, recent, close, ahead = _fit(moves), moves[-1, :LAGS], rows["close"].iloc[-1], []
    for _ in range(AHEAD):
        move = weights[0] + weights[1:] @ recent
        close = close * np.exp(move)
        recent = np.concatenate([[move], recent[:-1]])
        ahead.append(close)
    return pd.DataFrame({
        "symbol": [rows["symbol"].iloc[0]],
        "n_examples": [len(moves)],
        "error": [np.sqrt(np.mean(error**2))],
        "naive_error": [np.sqrt(np.mean(later[:, 0] ** 2))],
        "forecast": [ahead],
        "weights": [weights.tolist()],
    })


def forecasts(bars: DataFrame) -> DataFrame:
    """Per symbol with enough examples: model, its error on the latest fifth of days, and the next closes.

    ``naive_error`` is the error of predicting no move at all.
    """
    return lagged_moves(bars).groupBy("symbol").applyInPandas(_forecast, FORECAST)
