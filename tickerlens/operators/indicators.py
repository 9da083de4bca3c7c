"""Technical indicators over daily bars, per symbol and by position.

All indicators are window functions over ``partitionBy("symbol")
.orderBy("trade_date")``.  The whole chain plans as one shuffle by symbol
and one sort; every later window reuses that partitioning and order, so the
price index costs one exchange however many indicators it stacks.  A
symbol's window holds one row per trading day, so a task's work is bounded
by the length of the price history, not by the size of the table.

Positions, not calendar days, define every frame: ``i`` is the 0-based
position of a bar in date order within its symbol.  The stages run in a
fixed order:

A. over all bars: previous close ``yc``, close ten rows back ``tdac``,
   five-row lowest low ``ll`` and highest high ``hh``, ten-row mean ``ma``;
B. trim: keep ``skip <= i < skip + take`` (``take=None`` keeps the rest);
C. over the trimmed rows only: nine-row sums of close on up days and on
   other days, and on-balance volume running from the first trimmed row;
D. strength index ``rsi`` and stochastic ``k``;
E. five 0/1 votes.

Input bars must be unique on ``(symbol, trade_date)`` (see
``operators.bars.load_bars``).  Prices stay decimals; every vote compares
exact decimals, and only the reported ``ma``, ``rsi`` and ``k`` values are
doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.schemas import PRICE

SKIP = 10
TAKE = 400


def by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _rows(n: int) -> Window:
    """The current row and the ``n - 1`` before it."""
    return by_symbol().rowsBetween(-(n - 1), Window.currentRow)


def _dec(value) -> Column:
    return F.lit(Decimal(str(value)))


def base_indicators(
    bars: DataFrame, lag: int = 10, extremes: int = 5, ma: int = 10
) -> DataFrame:
    """Stage A: position and price windows over every bar of a symbol."""
    w = by_symbol()
    staged = bars.select(
        *bars.columns,
        (F.row_number().over(w) - 1).alias("i"),
        F.lag("close", 1).over(w).alias("yc"),
        F.lag("close", lag).over(w).alias("tdac"),
        F.min("low").over(_rows(extremes)).alias("ll"),
        F.max("high").over(_rows(extremes)).alias("hh"),
        F.sum("close").over(_rows(ma)).alias("ma_sum"),
        F.count("close").over(_rows(ma)).alias("ma_n"),
    )
    return staged.select(
        *staged.columns,
        (F.col("ma_sum").cast("double") / F.col("ma_n")).alias("ma"),
        F.lag("ma_sum", 1).over(w).alias("ma_sum_prev"),
        F.lag("ma_n", 1).over(w).alias("ma_n_prev"),
    )


def trim_condition(skip: int = SKIP, take: int | None = TAKE) -> Column:
    cond = F.col("i") >= skip
    if take is not None:
        cond = cond & (F.col("i") < skip + take)
    return cond


def _vote(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0; a null condition votes 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def trimmed_indicators(
    base: DataFrame,
    skip: int = SKIP,
    take: int | None = TAKE,
    sums: int = 9,
    rsi_above: float = 50,
    k_above: float = 80,
) -> DataFrame:
    """Stages B-E over the output of :func:`base_indicators`."""
    w = by_symbol()
    up = F.coalesce(F.col("close") > F.col("yc"), F.lit(False))
    zero = F.lit(0).cast(PRICE)
    vol = F.coalesce(F.col("volume"), F.lit(0).cast("long"))
    trimmed = base.filter(trim_condition(skip, take)).withColumn("up", up.cast("int"))
    is_up = F.col("up") == 1
    staged = trimmed.select(
        *trimmed.columns,
        F.sum(F.when(is_up, F.col("close")).otherwise(zero)).over(_rows(sums)).cast(PRICE).alias("up_sum"),
        F.sum(F.when(is_up, zero).otherwise(F.col("close"))).over(_rows(sums)).cast(PRICE).alias("down_sum"),
        F.sum(F.when(is_up, vol).otherwise(-vol))
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("obv"),
    )
    u, d = F.col("up_sum"), F.col("down_sum")
    close, ll, hh = F.col("close"), F.col("ll"), F.col("hh")
    rsi = F.when(
        d != 0, F.lit(100.0) - F.lit(100.0) / (u.cast("double") / d.cast("double") + F.lit(1.0))
    )
    k = F.when(hh != ll, (close - ll).cast("double") / (hh - ll).cast("double") * F.lit(100.0))
    # Exact forms of rsi > T and k > T, for d > 0 and hh > ll.
    rsi_vote = (d > 0) & ((u + d) * _dec(100 - rsi_above) > d * 100)
    k_vote = (hh > ll) & ((close - ll) * 100 > (hh - ll) * _dec(k_above))
    ma_vote = F.col("ma_sum") * F.col("ma_n_prev") > F.col("ma_sum_prev") * F.col("ma_n")
    return staged.select(
        *staged.columns,
        rsi.alias("rsi"),
        k.alias("k"),
        (close - F.col("tdac")).cast(PRICE).alias("pmo"),
        (close - F.col("yc")).cast(PRICE).alias("change"),
        _vote(F.col("obv") > F.lag("obv", 1).over(w)).alias("obv_pred"),
        _vote(close > F.col("tdac")).alias("pmo_pred"),
        _vote(rsi_vote).alias("rsi_pred"),
        _vote(k_vote).alias("k_pred"),
        _vote(ma_vote).alias("ma_pred"),
    )


def indicator_frame(
    bars: DataFrame, skip: int = SKIP, take: int | None = TAKE, **params
) -> DataFrame:
    """All indicators and votes for the trimmed rows of every symbol."""
    base_keys = {"lag", "extremes", "ma"}
    base = base_indicators(bars, **{k: v for k, v in params.items() if k in base_keys})
    rest = {k: v for k, v in params.items() if k not in base_keys}
    return trimmed_indicators(base, skip=skip, take=take, **rest)


# ---- one operator per indicator -------------------------------------------


def lagged_close(bars: DataFrame, lag: int = 10) -> DataFrame:
    """Previous close ``yc`` and the close ``lag`` rows back ``tdac``."""
    return base_indicators(bars, lag=lag).select("symbol", "trade_date", "close", "yc", "tdac")


def rolling_extremes(bars: DataFrame, n: int = 5) -> DataFrame:
    """Lowest low and highest high of the last ``n`` bars, current included."""
    return base_indicators(bars, extremes=n).select("symbol", "trade_date", "ll", "hh")


def moving_average(bars: DataFrame, n: int = 10) -> DataFrame:
    """Mean close of the last ``n`` bars (fewer at the start of a series)."""
    return base_indicators(bars, ma=n).select("symbol", "trade_date", "ma")


def trim_series(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Drop the first ``skip`` bars of each symbol and keep ``take`` more."""
    positioned = bars.select(
        "symbol", "trade_date", "close", (F.row_number().over(by_symbol()) - 1).alias("i")
    )
    return positioned.filter(trim_condition(skip, take)).withColumnRenamed("i", "pos")


def price_change(bars: DataFrame) -> DataFrame:
    """Close change against the previous bar and a strict-rise flag."""
    base = base_indicators(bars).filter(F.col("i") >= 1)
    return base.select(
        "symbol",
        "trade_date",
        (F.col("close") - F.col("yc")).cast(PRICE).alias("change"),
        _vote(F.col("close") > F.col("yc")).alias("up"),
    )


def up_down_sums(bars: DataFrame, n: int = 9, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Nine-row sums of close on up days and on other days, trimmed rows."""
    return indicator_frame(bars, skip, take, sums=n).select("symbol", "trade_date", "up_sum", "down_sum")


def rsi(bars: DataFrame, n: int = 9, threshold: float = 50, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Strength index from the sums of closes, and its vote above ``threshold``."""
    return indicator_frame(bars, skip, take, sums=n, rsi_above=threshold).select(
        "symbol", "trade_date", "rsi", "rsi_pred"
    )


def momentum(bars: DataFrame, n: int = 10, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Close minus the close ``n`` rows back, voting 1 when positive.

    Covers rows ``skip + 1 .. skip + take`` of all bars.
    """
    base = base_indicators(bars, lag=n)
    cond = F.col("i") >= skip + 1
    if take is not None:
        cond = cond & (F.col("i") <= skip + take)
    return base.filter(cond).select(
        "symbol",
        "trade_date",
        (F.col("close") - F.col("tdac")).cast(PRICE).alias("pmo"),
        _vote(F.col("close") > F.col("tdac")).alias("pmo_pred"),
    )


def stochastic_k(bars: DataFrame, n: int = 5, threshold: float = 80, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Close within the ``n``-bar range in percent, voting above ``threshold``."""
    return indicator_frame(bars, skip, take, extremes=n, k_above=threshold).select(
        "symbol", "trade_date", "k", "k_pred"
    )


def on_balance_volume(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Running signed volume from the first trimmed row; null volume adds 0."""
    return indicator_frame(bars, skip, take).select("symbol", "trade_date", "volume", "obv")


def _scored_rows(frame: DataFrame, skip: int) -> DataFrame:
    """Rows where every indicator and its previous value exist."""
    return frame.filter(F.col("i") >= skip + 1)


def obv_signal(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Votes 1 when on-balance volume rose since the previous trimmed row."""
    return _scored_rows(indicator_frame(bars, skip, take), skip).select("symbol", "trade_date", "obv", "obv_pred")


def ma_signal(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """Votes 1 when the moving average rose since the previous bar."""
    return _scored_rows(indicator_frame(bars, skip, take), skip).select("symbol", "trade_date", "ma", "ma_pred")


def indicator_table(bars: DataFrame, skip: int = SKIP, take: int | None = TAKE) -> DataFrame:
    """The five indicators of each symbol and day aligned in one row."""
    return _scored_rows(indicator_frame(bars, skip, take), skip).select(
        "symbol", "trade_date", "close", "tdac", "obv", "rsi", "k", "ma"
    )
