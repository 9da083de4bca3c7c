"""Price queries against independent DuckDB statements of their results."""

import pytest

from oracle import assert_matches, duck
from tickerlens.plans import prices
from tickerlens.plans import prices_sql as sql

CASES = {
    "load_bars": (prices.load_bars, sql.LOAD_BARS_SQL, ["symbol", "trade_date"]),
    "quarantine_bars": (prices.quarantine_bars, sql.QUARANTINE_BARS_SQL, ["symbol", "trade_date"]),
    "lagged_close": (prices.lagged_close, sql.LAGGED_CLOSE_SQL, ["symbol", "trade_date"]),
    "rolling_extremes": (prices.rolling_extremes, sql.ROLLING_EXTREMES_SQL, ["symbol", "trade_date"]),
    "moving_average": (prices.moving_average, sql.MOVING_AVERAGE_SQL, ["symbol", "trade_date"]),
    "trim_series": (prices.trim_series, sql.TRIM_SERIES_SQL, ["symbol", "trade_date"]),
    "price_change": (prices.price_change, sql.PRICE_CHANGE_SQL, ["symbol", "trade_date"]),
    "up_down_sums": (prices.up_down_sums, sql.UP_DOWN_SUMS_SQL, ["symbol", "trade_date"]),
    "rsi": (prices.rsi, sql.RSI_SQL, ["symbol", "trade_date"]),
    "momentum": (prices.momentum, sql.MOMENTUM_SQL, ["symbol", "trade_date"]),
    "stochastic_k": (prices.stochastic_k, sql.STOCHASTIC_K_SQL, ["symbol", "trade_date"]),
    "on_balance_volume": (prices.on_balance_volume, sql.ON_BALANCE_VOLUME_SQL, ["symbol", "trade_date"]),
    "obv_signal": (prices.obv_signal, sql.OBV_SIGNAL_SQL, ["symbol", "trade_date"]),
    "ma_signal": (prices.ma_signal, sql.MA_SIGNAL_SQL, ["symbol", "trade_date"]),
    "indicator_table": (prices.indicator_table, sql.INDICATOR_TABLE_SQL, ["symbol", "trade_date"]),
    "vote_signal": (prices.vote_signal, sql.VOTE_SIGNAL_SQL, ["symbol", "trade_date"]),
    "price_index": (prices.price_index, sql.PRICE_INDEX_SQL, ["symbol", "trade_date"]),
    "price_index_full_history": (prices.price_index_full_history, sql.PRICE_INDEX_FULL_HISTORY_SQL, ["symbol", "trade_date"]),
    "latest_signals": (prices.latest_signals, sql.LATEST_SIGNALS_SQL, ["symbol"]),
    "daily_signal_breadth": (prices.daily_signal_breadth, sql.DAILY_SIGNAL_BREADTH_SQL, ["trade_date"]),
    "signal_scorecard": (prices.signal_scorecard, sql.SIGNAL_SCORECARD_SQL, ["symbol"]),
    "training_table": (prices.training_table, sql.TRAINING_TABLE_SQL, ["symbol", "trade_date"]),
    "preview_first_rows": (prices.preview_first_rows, sql.PREVIEW_FIRST_ROWS_SQL, ["symbol", "trade_date"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    fn, statement, keys = CASES[name]
    assert_matches(fn(spark, tables), duck(tables), statement, keys)


def test_next_day_scorecard_matches_sql(spark, odd):
    assert_matches(prices.next_day_scorecard(spark, odd), duck(odd), sql.NEXT_DAY_SCORECARD_SQL, ["symbol"])


def test_checked_unique_fails_on_repeated_key(spark):
    from tickerlens.operators.bars import checked_unique

    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "symbol string, trade_date int")
    with pytest.raises(Exception, match="duplicate key"):
        checked_unique(df, ["symbol", "trade_date"]).collect()
    assert checked_unique(df.distinct(), ["symbol", "trade_date"]).count() == 2


@pytest.mark.parametrize("zone,ansi", [("America/Los_Angeles", "false"), ("Asia/Kolkata", "true")])
def test_results_do_not_depend_on_session_zone_or_ansi(spark, odd, zone, ansi):
    from tickerlens.plans import posts as post_plans
    from tickerlens.plans import posts_sql

    before = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        con = duck(odd)
        assert_matches(prices.price_index(spark, odd), con, sql.PRICE_INDEX_SQL, ["symbol", "trade_date"])
        assert_matches(post_plans.sentiment_counts(spark, odd), con, posts_sql.SENTIMENT_COUNTS_SQL, ["cashtag", "sentiment", "timeslice"])
        assert_matches(post_plans.parse_created_at_query(spark, odd), con, posts_sql.PARSE_CREATED_AT_SQL, ["id"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before[0])
        spark.conf.set("spark.sql.ansi.enabled", before[1])


def test_quarantine_summary_matches_sql(spark, odd):
    assert_matches(prices.quarantine_summary(spark, odd), duck(odd), sql.QUARANTINE_SUMMARY_SQL, ["symbol", "month", "reason"])
