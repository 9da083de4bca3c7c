"""Headered CSV inputs in the layout price and filing feeds deliver.

Price files carry one symbol each, headed ``Date,Open,High,Low,Close,
Adj Close,Volume`` (optionally ``Symbol``); filing files are headed with
balance-sheet captions.  Columns are bound by header name, case and
spacing ignored, and cast with ``try_cast`` so a malformed value becomes
null instead of failing the job.  When a price file has no symbol column
the symbol is its file name without extension.  All files read together
must share one header layout; a file with another layout fails the read.
Text may be quoted, with quotes inside it doubled, and then hold commas and
line breaks; it arrives unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.schemas import DAILY_BARS, FILINGS

# Header captions of price files, by our column name.
PRICE_HEADERS = {
    "symbol": ["symbol", "ticker"],
    "trade_date": ["date", "trade_date"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "adj_close": ["adj close", "adj_close", "adjclose", "adjusted close"],
    "volume": ["volume"],
    "loaded_at": ["loaded_at"],
}

# Header captions of filing files, by our column name.
FILING_HEADERS = {
    "accession_no": ["accession_no", "accession number"],
    "ticker": ["ticker symbol", "ticker"],
    "fiscal_year": ["fiscal_year", "for year", "fiscal year"],
    "period_end": ["period_end", "period ending"],
    "form": ["form"],
    "filed_at": ["filed_at"],
    "cash": ["cash and cash equivalents", "cash"],
    "current_assets": ["total current assets", "current_assets"],
    "current_liabilities": ["total current liabilities", "current_liabilities"],
    "long_term_debt": ["long-term debt", "long term debt", "long_term_debt"],
    "total_equity": ["total equity", "total_equity"],
    "net_cash_flow": ["net cash flow", "net_cash_flow"],
}


def _read_headered(spark: SparkSession, path: str) -> DataFrame:
    """All files of one read share the first file's header layout; a file
    whose header differs fails the read instead of shifting columns."""
    return spark.read.options(header=True, enforceSchema=False, multiLine=True, escape='"').csv(path)


def _norm(name: str) -> str:
    return re.sub(r"[\s_]+", " ", name.strip().lower())


def _bind(df: DataFrame, headers: dict[str, list[str]]) -> dict[str, str]:
    """Our column name -> the file's header, for the headers present."""
    present = {_norm(c): c for c in df.columns}
    out = {}
    for ours, captions in headers.items():
        for caption in captions:
            if _norm(caption) in present:
                out[ours] = present[_norm(caption)]
                break
    return out


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered price CSV files as raw bar deliveries (``DAILY_BARS``)."""
    raw = _read_headered(spark, path).select("*", "_metadata.file_name")
    bound = _bind(raw, PRICE_HEADERS)
    cols = []
    for field in DAILY_BARS.fields:
        name = field.name
        if name in bound:
            src = bound[name]
            if name == "volume":
                # Volumes may be written as "12.0"; cast through a decimal.
                value = F.expr(f"try_cast(try_cast(`{src}` AS DECIMAL(38,6)) AS BIGINT)")
            else:
                value = F.expr(f"try_cast(`{src}` AS {field.dataType.simpleString()})")
        elif name == "symbol":
            value = F.upper(F.regexp_replace(F.col("file_name"), r"\.[^.]*$", ""))
        elif name == "loaded_at":
            value = F.current_timestamp()
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(name))
    return raw.select(*cols)


def read_fundamentals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered filing CSV files as raw filings (``FILINGS``).

    The fiscal year may be written as ``2012.0``, and is the period end's year
    where it is missing; in rows with neither it is null.
    """
    raw = _read_headered(spark, path)
    bound = _bind(raw, FILING_HEADERS)
    cols = []
    for field in FILINGS.fields:
        if field.name in bound:
            number = "try_cast(try_cast(`{0}` AS decimal(20,4)) AS int)" if field.name == "fiscal_year" else "try_cast(`{0}` AS {1})"
            value = F.expr(number.format(bound[field.name], field.dataType.simpleString()))
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    df = raw.select(*cols).withColumn("fiscal_year", F.coalesce("fiscal_year", F.year("period_end")))
    # Files without filing metadata: one filing per ticker and year.
    return df.withColumn(
        "accession_no",
        F.coalesce("accession_no", F.concat_ws("-", "ticker", F.col("fiscal_year").cast("string"))),
    ).withColumn("filed_at", F.coalesce("filed_at", F.lit(0).cast("timestamp")))
