"""Headered CSV inputs and JSON-landed statuses."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tickerlens.operators import bars as bar_ops
from tickerlens.operators import fundamentals as fun
from tickerlens.sources.csv_inputs import read_fundamentals_csv, read_prices_csv
from tickerlens.sources.tables import Tables
from tickerlens.streaming.sources import status_stream


def test_price_csv_binds_by_header_and_names_symbol_from_file(spark, scratch):
    os.makedirs(f"{scratch}/prices")
    with open(f"{scratch}/prices/zorb.csv", "w") as f:
        f.write("Date,Open,High,Low,Close,Adj Close,Volume\n")
        f.write("2023-01-03,99.5,101.2,98.0,100.1,99.0,12.0\n")
        f.write("2023-01-04,100.1,102.0,99.5,99.5,98.5,bad\n")
    os.makedirs(f"{scratch}/other")
    with open(f"{scratch}/other/kvlt.csv", "w") as f:
        f.write("Volume,Close,Date,High,Low,Open,Adj_Close,Symbol\n")
        f.write("500,9.5,2023-01-03,10,9,9.2,9.4,KVLT\n")
    df = read_prices_csv(spark, f"{scratch}/prices").unionByName(read_prices_csv(spark, f"{scratch}/other"))
    rows = {(r.symbol, r.trade_date): r for r in df.collect()}
    z = rows[("ZORB", dt.date(2023, 1, 3))]
    assert (z.open, z.high, z.low, z.close, z.adj_close, z.volume) == (
        Decimal("99.5000"), Decimal("101.2000"), Decimal("98.0000"), Decimal("100.1000"), Decimal("99.0000"), 12)
    assert rows[("ZORB", dt.date(2023, 1, 4))].volume is None
    k = rows[("KVLT", dt.date(2023, 1, 3))]
    assert (k.close, k.volume) == (Decimal("9.5000"), 500)
    # 100.1 must rank above 99.5: prices compare as numbers
    assert bar_ops.load_bars(df).agg(F.max("close")).first()[0] == Decimal("100.1000")


def test_mixed_header_layouts_fail_instead_of_shifting(spark, scratch):
    import pytest

    os.makedirs(f"{scratch}/mixed")
    with open(f"{scratch}/mixed/a.csv", "w") as f:
        f.write("Date,Close\n2023-01-03,1.5\n")
    with open(f"{scratch}/mixed/b.csv", "w") as f:
        f.write("Close,Date\n2.5,2023-01-03\n")
    with pytest.raises(Exception):
        read_prices_csv(spark, f"{scratch}/mixed").collect()


def test_fundamentals_csv_binds_captions(spark, scratch):
    os.makedirs(f"{scratch}/fund")
    with open(f"{scratch}/fund/a.csv", "w") as f:
        f.write("Ticker Symbol,For Year,Cash and Cash Equivalents,Total Current Assets,"
                "Total Current Liabilities,Long-Term Debt,Total Equity,Net Cash Flow\n")
        f.write("zorb ,2020,50,50,100,200,100,100\n")
        f.write("KVLT,2020,300,300,100,100,100,200\n")
    ratios = fun.fundamental_ratios(fun.load_filings(read_fundamentals_csv(spark, f"{scratch}/fund")))
    got = {r.ticker: r for r in fun.screens(ratios).collect()}
    assert got["ZORB"].screen == "bad" and got["KVLT"].screen == "good"


def test_json_landed_statuses_stream(spark, odd, scratch):
    Tables(spark, odd).statuses().limit(50).write.json(f"{scratch}/landing")
    stream = status_stream(spark, f"{scratch}/landing", file_format="json")
    q = stream.writeStream.format("memory").queryName("landed_json").trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.table("landed_json")
    assert got.count() == 50
    assert got.schema == Tables(spark, odd).statuses().schema


def test_stream_preview_shows_first_rows_per_batch(spark, odd, scratch):
    from tickerlens.operators.preview import start_preview

    statuses = Tables(spark, odd).statuses()
    statuses.write.parquet(f"{scratch}/feed")
    seen = []
    stream = status_stream(spark, f"{scratch}/feed")
    start_preview(stream, ["id", "received_at"], 5, show=lambda b, rows: seen.append(rows)).awaitTermination()
    want = statuses.orderBy("id", "received_at").limit(5).collect()
    assert [r.id for r in seen[0]] == [r.id for r in want]


def test_filing_years_written_as_decimals_or_period_ends(spark, scratch):
    from pathlib import Path

    # Made-up filings.
    for name, lines in {
        "years": ["Ticker Symbol,Period Ending,For Year", "AAA,2012-12-31,2012.0", "AAA,2013-12-31,2013.0"],
        "ends": ["Ticker Symbol,Period Ending", "BBB,2012-12-31", "BBB,2013-12-31"],
    }.items():
        Path(scratch, name).mkdir()
        Path(scratch, name, "filings.csv").write_text("\n".join(lines) + "\n")
        found = fun.load_filings(read_fundamentals_csv(spark, f"{scratch}/{name}")).collect()
        assert sorted(r.fiscal_year for r in found) == [2012, 2013]


def test_whole_jobs_run_from_csv_as_from_parquet(spark, sf0001, scratch):
    from tickerlens.plans.fundamentals import screens_job
    from tickerlens.plans.price_jobs import price_index_job
    from tickerlens.sources.csv_inputs import read_fundamentals_csv, read_prices_csv

    for table, job, read in [("daily_bars", price_index_job, read_prices_csv), ("filings", screens_job, read_fundamentals_csv)]:
        source = f"{sf0001}/{table}.parquet"
        spark.read.parquet(source).write.option("header", True).csv(f"{scratch}/{table}")
        want = job(spark, source, f"{scratch}/{table}-from-parquet").collect()
        got = job(spark, f"{scratch}/{table}", f"{scratch}/{table}-from-csv", read=read).collect()
        assert want and sorted(map(str, got)) == sorted(map(str, want))
