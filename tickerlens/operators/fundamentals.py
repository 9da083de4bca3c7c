"""Balance-sheet ratios and two screens over annual filings.

A company year can be filed more than once: amendments re-send
``(ticker, fiscal_year)`` later with revised values, and deliveries repeat.
The current filing is the one with the latest ``filed_at``, ties going to
the larger ``accession_no``.  Tickers are cleaned (trimmed, upper-cased)
before grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILING_COLUMNS = [
    "accession_no", "ticker", "fiscal_year", "period_end", "form", "filed_at",
    "cash", "current_assets", "current_liabilities", "long_term_debt", "total_equity",
    "net_cash_flow",
]
RATIOS = ["cash_ratio", "current_ratio", "debt_ratio", "cash_by_debt"]


def clean_ticker(col: Column) -> Column:
    return F.upper(F.trim(col))


def load_filings(filings: DataFrame) -> DataFrame:
    """The current filing of every cleaned ``(ticker, fiscal_year)``."""
    rest = [c for c in FILING_COLUMNS if c not in ("ticker", "fiscal_year", "filed_at", "accession_no")]
    latest = (
        filings.withColumn("ticker", clean_ticker(F.col("ticker")))
        .groupBy("ticker", "fiscal_year")
        .agg(F.max(F.struct("filed_at", "accession_no", *rest)).alias("f"))
    )
    return latest.select("ticker", "fiscal_year", "f.*").select(*FILING_COLUMNS)


def _ratio(num: str, den: str) -> Column:
    """``num / den``; null when either is null or the divisor is zero."""
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def with_ratios(filings: DataFrame) -> DataFrame:
    """Filings with their cash, current, debt and cash-flow-to-debt ratios."""
    return filings.select(
        "*",
        _ratio("cash", "current_liabilities").alias("cash_ratio"),
        _ratio("current_assets", "current_liabilities").alias("current_ratio"),
        _ratio("long_term_debt", "total_equity").alias("debt_ratio"),
        _ratio("net_cash_flow", "long_term_debt").alias("cash_by_debt"),
    )


def fundamental_ratios(filings: DataFrame) -> DataFrame:
    """The four ratios per company year."""
    return with_ratios(filings).select("ticker", "fiscal_year", *RATIOS)


def bad_condition(debt_limit: float = 2.0, floor: float = 1.0) -> Column:
    """High leverage and weak liquidity; a null ratio fails."""
    return (
        (F.col("debt_ratio") >= debt_limit)
        & (F.col("cash_ratio") < floor)
        & (F.col("current_ratio") < floor)
        & (F.col("cash_by_debt") < floor)
    )


def good_condition(debt_limit: float = 2.0, floor: float = 1.0) -> Column:
    """Low leverage and strong liquidity; a null ratio fails."""
    return (
        (F.col("debt_ratio") < debt_limit)
        & (F.col("cash_ratio") >= floor)
        & (F.col("current_ratio") >= floor)
        & (F.col("cash_by_debt") >= floor)
    )


def screen_bad(ratios: DataFrame) -> DataFrame:
    return ratios.filter(bad_condition())


def screen_good(ratios: DataFrame, as_written: bool = False) -> DataFrame:
    """The good screen; ``as_written=True`` applies the bad screen's test
    instead, for comparison with outputs produced that way."""
    return ratios.filter(bad_condition() if as_written else good_condition())


def screens(ratios: DataFrame) -> DataFrame:
    """Both screens in one pass, labelled ``bad`` or ``good``."""
    screen = F.when(bad_condition(), F.lit("bad")).when(good_condition(), F.lit("good"))
    return (
        ratios.withColumn("screen", screen)
        .filter(F.col("screen").isNotNull())
        .select("screen", "ticker", "fiscal_year", *RATIOS)
    )


def latest_year_screens(ratios: DataFrame) -> DataFrame:
    """Each ticker's greatest fiscal year, kept only if it is screened."""
    last = ratios.groupBy("ticker").agg(F.max("fiscal_year").alias("fiscal_year"))
    return screens(ratios).join(last, ["ticker", "fiscal_year"], "inner")


def screened_signals(ratios: DataFrame, latest: DataFrame) -> DataFrame:
    """Screened companies (latest year) beside their latest price signal."""
    screened = latest_year_screens(ratios)
    signals = latest.select(F.col("symbol").alias("ticker"), "trade_date", "signal")
    return screened.join(signals, "ticker", "inner").select(
        "ticker", "fiscal_year", "screen", "trade_date", "signal"
    )
