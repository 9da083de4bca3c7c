"""Fundamentals queries against DuckDB statements, and screen edge cases."""

import pytest

from oracle import assert_matches, duck
from tickerlens.operators import fundamentals as fun
from tickerlens.plans import fundamentals as plans
from tickerlens.plans import fundamentals_sql as sql

CASES = {
    "load_filings": (plans.load_filings, sql.LOAD_FILINGS_SQL, ["ticker", "fiscal_year"]),
    "fundamental_ratios": (plans.fundamental_ratios, sql.FUNDAMENTAL_RATIOS_SQL, ["ticker", "fiscal_year"]),
    "screen_bad": (plans.screen_bad, sql.SCREEN_BAD_SQL, ["ticker", "fiscal_year"]),
    "screen_good": (plans.screen_good, sql.SCREEN_GOOD_SQL, ["ticker", "fiscal_year"]),
    "fundamentals_screen_job": (plans.fundamentals_screen_job, sql.FUNDAMENTALS_SCREEN_JOB_SQL, ["screen", "ticker", "fiscal_year"]),
    "screened_signals": (plans.screened_signals, sql.SCREENED_SIGNALS_SQL, ["ticker"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fundamentals_match_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    fn, statement, keys = CASES[name]
    assert_matches(fn(spark, tables), duck(tables), statement, keys)


def test_screen_edges(spark):
    rows = [
        # ticker, year, cash, current_assets, current_liabilities, debt, equity, net_cash_flow
        ("EXACT2", 2020, 50.0, 50.0, 100.0, 200.0, 100.0, 100.0),   # debt ratio exactly 2 -> bad
        ("CASH1", 2020, 100.0, 50.0, 100.0, 300.0, 100.0, 100.0),   # cash ratio exactly 1 -> neither
        ("ZEROEQ", 2020, 50.0, 50.0, 100.0, 200.0, 0.0, 100.0),     # zero equity -> null ratio
        ("ZEROLIAB", 2020, 50.0, 50.0, 0.0, 200.0, 100.0, 100.0),   # zero liabilities -> null
        ("GOOD", 2020, 300.0, 300.0, 100.0, 100.0, 100.0, 200.0),   # good
        ("NEG", 2020, 50.0, 50.0, 100.0, 300.0, -100.0, 10.0),      # negative equity -> negative ratio
    ]
    df = spark.createDataFrame(
        rows,
        "ticker string, fiscal_year int, cash double, current_assets double, current_liabilities double,"
        " long_term_debt double, total_equity double, net_cash_flow double",
    )
    ratios = fun.fundamental_ratios(df)
    bad = {r.ticker for r in fun.screen_bad(ratios).collect()}
    good = {r.ticker for r in fun.screen_good(ratios).collect()}
    assert bad == {"EXACT2"}
    assert good == {"GOOD"}
    assert {r.ticker for r in fun.screen_good(ratios, as_written=True).collect()} == bad
    both = fun.screens(ratios).collect()
    assert sorted((r.screen, r.ticker) for r in both) == [("bad", "EXACT2"), ("good", "GOOD")]
    neg = ratios.filter("ticker = 'NEG'").first()
    assert neg.debt_ratio == -3.0


def test_load_filings_prefers_amendment_and_cleans_ticker(spark):
    from datetime import date, datetime

    rows = [
        ("0000001-21-000001", " zorb ", 2020, date(2020, 12, 31), "10-K", datetime(2021, 3, 1), 1.0),
        ("0000001-21-000009", "ZORB", 2020, date(2020, 12, 31), "10-K/A", datetime(2021, 6, 1), 2.0),
        ("0000001-21-000009", "ZORB", 2020, date(2020, 12, 31), "10-K/A", datetime(2021, 6, 1), 2.0),
        ("0000001-21-000002", "KVLT", 2020, date(2020, 12, 31), "10-K", datetime(2021, 3, 1), 5.0),
        ("0000001-21-000003", "KVLT", 2020, date(2020, 12, 31), "10-K", datetime(2021, 3, 1), 6.0),
    ]
    df = spark.createDataFrame(
        rows, "accession_no string, ticker string, fiscal_year int, period_end date, form string, filed_at timestamp, cash double"
    )
    for c in ["current_assets", "current_liabilities", "long_term_debt", "total_equity", "net_cash_flow"]:
        df = df.withColumn(c, df.cash * 0)
    got = {(r.ticker, r.fiscal_year): (r.accession_no, r.cash) for r in fun.load_filings(df).collect()}
    assert got == {
        ("ZORB", 2020): ("0000001-21-000009", 2.0),
        ("KVLT", 2020): ("0000001-21-000003", 6.0),
    }


def test_screens_job_refuses_existing_folder_and_never_double_screens(spark, odd, scratch):
    out = f"{scratch}/screens"
    rows = plans.screens_job(spark, f"{odd}/filings.parquet", out).collect()
    keys = [(r.ticker, r.fiscal_year) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r.screen for r in rows} <= {"bad", "good"}
    with pytest.raises(Exception):
        plans.screens_job(spark, f"{odd}/filings.parquet", out)
