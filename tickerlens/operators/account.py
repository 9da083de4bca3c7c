"""What the signal does over time: its changes, and an account that trades on it.

Both are windows over each symbol's rows of the price index in date order, so a
task's work is bounded by the length of a price history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.indicators import by_symbol


def signal_changes(index: DataFrame) -> DataFrame:
    """Rows whose signal differs from that of the symbol's previous row; the first row never counts."""
    old = index.select("symbol", "trade_date", "close", F.lag("signal").over(by_symbol()).alias("old_signal"), "signal")
    return old.where("old_signal <> signal")


def signal_backtest(index: DataFrame) -> DataFrame:
    """One unit of money per symbol, traded on the signal, beside simply holding the share.

    The share is bought at the close of a row with signal 1, unless held, and
    sold at the close of a row with signal -1.  The account is kept as a
    logarithm: the sum of the close's moves on rows before which it was held.
    """
    w = by_symbol()
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    last_call = F.last(F.when(F.col("signal") != 0, F.col("signal")), ignorenulls=True).over(so_far)
    after = index.select("symbol", "trade_date", "close", F.coalesce(last_call == 1, F.lit(False)).alias("held"))
    before = after.select(
        "*",
        F.coalesce(F.lag("held").over(w), F.lit(False)).alias("held_before"),
        F.log(F.col("close").cast("double") / F.lag("close").over(w).cast("double")).alias("move"),
    )
    account = F.sum(F.when(F.col("held_before"), F.col("move")).otherwise(0.0)).over(so_far)
    valued = before.withColumn("account", account).withColumn("highest", F.max("account").over(so_far))
    return valued.groupBy("symbol").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("held") & ~F.col("held_before")).alias("n_buys"),
        F.count_if("held_before").alias("n_held"),
        F.exp(F.max_by("account", "trade_date")).alias("strategy_value"),
        (F.max_by("close", "trade_date").cast("double") / F.min_by("close", "trade_date").cast("double")).alias("hold_value"),
        F.exp(F.min(F.col("account") - F.col("highest"))).alias("worst_dip"),
    )
