"""The five-vote signal, its same-day score and reports built on it.

``price_index`` is the flagship table: per symbol and day the five votes,
their sum ``p``, the buy (+1) / hold (0) / sell (-1) signal and its score
against the same day's direction.  The score describes the day the votes
were computed on; it is not forecast accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.indicators import SKIP, TAKE, indicator_frame

VOTES = ["obv_pred", "pmo_pred", "rsi_pred", "k_pred", "ma_pred"]

PRICE_INDEX_COLUMNS = [
    "symbol", "trade_date", "obv", "obv_pred", "close", "tdac", "pmo_pred", "rsi_pred",
    "k_pred", "ma_pred", "p", "signal", "label", "spike", "correct", "error",
]

TRAINING_COLUMNS = [
    "symbol", "trade_date", "adj_close", "close", "open", "yc", "tdac", "ll", "hh",
    "ma", "volume", "obv", "rsi", "k",
]


def with_signal(frame: DataFrame, buy_above: int = 4, sell_below: int = 2) -> DataFrame:
    """Add ``p`` (sum of votes), ``signal`` and the same-day score columns."""
    p = sum((F.col(v) for v in VOTES[1:]), F.col(VOTES[0])).cast("int")
    scored = frame.withColumn("p", p).withColumn(
        "signal",
        F.when(F.col("p") > buy_above, 1).when(F.col("p") < sell_below, -1).otherwise(0).cast("int"),
    )
    label = F.when(F.col("up") == 1, 1).otherwise(-1).cast("int")
    spike = (F.col("signal") * F.col("label")).cast("int")
    return (
        scored.withColumn("label", label)
        .withColumn("spike", spike)
        .withColumn("correct", F.when(F.col("spike") > 0, 1).otherwise(0).cast("int"))
        .withColumn("error", F.when(F.col("spike") < 0, -1).otherwise(0).cast("int"))
    )


def signal_frame(
    bars: DataFrame,
    skip: int = SKIP,
    take: int | None = TAKE,
    buy_above: int = 4,
    sell_below: int = 2,
) -> DataFrame:
    """Every indicator, vote and score for rows ``skip + 1 ..`` of the trim."""
    frame = indicator_frame(bars, skip, take).filter(F.col("i") >= skip + 1)
    return with_signal(frame, buy_above, sell_below)


def vote_signal(bars: DataFrame, buy_above: int = 4, sell_below: int = 2, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Five votes, their sum and the +1 / 0 / -1 signal per symbol and day."""
    return signal_frame(bars, skip, take, buy_above, sell_below).select(
        "symbol", "trade_date", *VOTES, "p", "signal"
    )


def price_index(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE, buy_above: int = 4, sell_below: int = 2) -> DataFrame:
    """Votes, signal and same-day score: at most ``take - 1`` rows per symbol."""
    return signal_frame(bars, skip, take, buy_above, sell_below).select(*PRICE_INDEX_COLUMNS)


def price_index_full_history(bars: DataFrame) -> DataFrame:
    """The price index over each symbol's whole history (no row cap)."""
    return price_index(bars, take=None)


def training_table(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE, warmup: int = 7) -> DataFrame:
    """Per-day features for the price model: rows ``skip + warmup ..``.

    Rows with a null ``rsi`` or ``k`` are kept; ``feature_vectors`` drops them.
    """
    frame = indicator_frame(bars, skip, take).filter(F.col("i") >= skip + warmup)
    return frame.select(*TRAINING_COLUMNS)


def signal_scorecard(index: DataFrame) -> DataFrame:
    """How often each symbol's signal agreed with the same day's move."""
    agg = index.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("signal") == 1, 1)).alias("n_buy"),
        F.count(F.when(F.col("signal") == -1, 1)).alias("n_sell"),
        F.count(F.when(F.col("correct") == 1, 1)).alias("n_correct"),
        F.count(F.when(F.col("error") == -1, 1)).alias("n_error"),
    )
    scored = F.col("n_correct") + F.col("n_error")
    return agg.withColumn(
        "hit_rate", F.when(scored > 0, F.col("n_correct").cast("double") / scored)
    )


def latest_signals(index: DataFrame) -> DataFrame:
    """Each symbol's most recent row: date, close, vote total and signal."""
    last = index.groupBy("symbol").agg(
        F.max(F.struct("trade_date", "close", "p", "signal")).alias("last")
    )
    return last.select("symbol", "last.trade_date", "last.close", "last.p", "last.signal")


def daily_signal_breadth(index: DataFrame) -> DataFrame:
    """Per trading day: how many symbols the index calls buy, sell or hold."""
    agg = index.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count(F.when(F.col("signal") == 1, 1)).alias("n_buy"),
        F.count(F.when(F.col("signal") == -1, 1)).alias("n_sell"),
        F.count(F.when(F.col("signal") == 0, 1)).alias("n_hold"),
    )
    return agg.withColumn("net", F.col("n_buy") - F.col("n_sell"))


def next_day_scorecard(index: DataFrame) -> DataFrame:
    """How often each symbol's signal called the next trading row's move.

    The same-day score cannot measure foresight, since the votes see the
    day's own close; this pairs each signal with the direction of the
    following row of the index (the next bar's ``label``).  Rows without a
    next row or with a hold signal are not scored.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("symbol").orderBy("trade_date")
    paired = index.select("symbol", "signal", F.lead("label", 1).over(w).alias("next_label"))
    called = paired.filter((F.col("signal") != 0) & F.col("next_label").isNotNull())
    agg = called.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("signal") == F.col("next_label"), 1)).alias("n_right"),
    )
    return agg.withColumn("next_day_hit_rate", F.col("n_right").cast("double") / F.col("n_calls"))
