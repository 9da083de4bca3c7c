"""Daily bars: one current, valid bar per symbol and trading day.

A bar delivery can be repeated or corrected later.  The current bar of a
``(symbol, trade_date)`` key is its delivery with the latest ``loaded_at``;
deliveries with equal key and ``loaded_at`` are copies, so which copy wins
does not matter.  The dedup is a hash aggregate with one ``max_by`` per
column: copies collapse map-side before the shuffle, which keeps a key that
is delivered very many times from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["symbol", "trade_date"]
VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_COLUMNS = KEY + VALUES + ["loaded_at"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of every ``(symbol, trade_date)``, valid or not."""
    return deliveries.groupBy(*KEY).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in VALUES],
        F.max("loaded_at").alias("loaded_at"),
    )


def rejection_reason() -> Column:
    """Why a bar is invalid, or null when it is valid."""
    close, low, high = F.col("close"), F.col("low"), F.col("high")
    return (
        F.when(close.isNull() | low.isNull() | high.isNull(), F.lit("null_price"))
        .when(close <= 0, F.lit("non_positive_close"))
        .when(low > high, F.lit("inverted_range"))
    )


def valid_bars(latest: DataFrame) -> DataFrame:
    """Keep bars with a positive close and a non-inverted range."""
    return latest.filter(rejection_reason().isNull()).select(*BAR_COLUMNS)


def rejected_bars(latest: DataFrame) -> DataFrame:
    """Current deliveries that fail validation, with the reason."""
    return (
        latest.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("symbol", "trade_date", "loaded_at", "reason")
    )


def load_bars(deliveries: DataFrame) -> DataFrame:
    """Current valid bars: unique on ``(symbol, trade_date)``."""
    return valid_bars(latest_deliveries(deliveries))


def quarantine_bars(deliveries: DataFrame) -> DataFrame:
    """Keys whose current delivery is invalid, with the reason."""
    return rejected_bars(latest_deliveries(deliveries))


def checked_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` unchanged, failing at run time if ``keys`` repeat.

    The check is a count over a window on the key.  Applied to a frame
    grouped by that key it needs no shuffle of its own, only a sort within
    the existing partitions.
    """
    from pyspark.sql import Window

    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    label = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    failed = F.raise_error(F.concat(F.lit("duplicate key: "), label))
    checked = df.withColumn("_key_ok", F.when(n > 1, failed.cast("boolean")).otherwise(F.lit(True)))
    return checked.filter(F.col("_key_ok")).drop("_key_ok")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once; empty when ``keys`` is unique."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: list[str]) -> None:
    """Fail when ``keys`` is not unique in ``df`` (runs one aggregation)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"key {keys} is not unique, e.g. {dup[0].asDict()}")


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected current bars per symbol, trading month and reason."""
    return rejected.groupBy(
        "symbol", F.trunc("trade_date", "month").alias("month"), "reason"
    ).agg(F.count(F.lit(1)).alias("n_bars"))
