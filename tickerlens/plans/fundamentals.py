"""Fundamentals queries over a folder of tables (``filings.parquet``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tickerlens.config import fresh_dir
from tickerlens.operators import fundamentals as fun
from tickerlens.plans import prices
from tickerlens.sources.exports import read_csv_by_position, write_csv
from tickerlens.sources.tables import Tables, read_filings, table_path


def current_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fun.load_filings(Tables(spark, tables_dir).filings())


def load_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest filing of each cleaned company year."""
    return current_filings(spark, tables_dir)


def fundamental_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fun.fundamental_ratios(current_filings(spark, tables_dir))


def screen_bad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fun.screen_bad(fundamental_ratios(spark, tables_dir))


def screen_good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fun.screen_good(fundamental_ratios(spark, tables_dir))


def screens_job(
    spark: SparkSession,
    filings_path: str,
    out_dir: str,
    read: Callable[[SparkSession, str], DataFrame] = read_filings,
) -> DataFrame:
    """Write both screens as headerless CSV, one folder per screen and ticker.

    Layout: ``out_dir/screen=bad/ticker=ZORB/part-...``; the fields are
    ``fiscal_year`` and the four ratios.  Fails if ``out_dir`` exists.
    Returns the written rows read back.  ``read`` reads the filings: Parquet, or
    headered CSV files with ``sources.csv_inputs.read_fundamentals_csv``.
    Filings without a fiscal year are set aside in ``out_dir/_without_year`` (Parquet).
    """
    filings = read(spark, filings_path)
    ratios = fun.fundamental_ratios(fun.load_filings(filings.where("fiscal_year is not null")))
    write_csv(fun.screens(ratios), out_dir, ["screen", "ticker"], ["fiscal_year"])
    filings.where("fiscal_year is null").write.parquet(f"{out_dir}/_without_year")
    fields = StructType(
        [StructField("fiscal_year", IntegerType())]
        + [StructField(r, DoubleType()) for r in fun.RATIOS]
    )
    return read_csv_by_position(spark, out_dir, fields, ["screen", "ticker"]).select(
        "screen", "ticker", "fiscal_year", *fun.RATIOS
    )


def fundamentals_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole fundamentals job into a fresh output folder."""
    return screens_job(spark, table_path(tables_dir, "filings"), fresh_dir(spark, "screens"))


def screened_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened companies (latest fiscal year) beside their latest signal."""
    return fun.screened_signals(
        fundamental_ratios(spark, tables_dir), prices.latest_signals(spark, tables_dir)
    )
