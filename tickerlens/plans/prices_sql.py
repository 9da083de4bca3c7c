"""DuckDB statements stating what the price queries return.

They run over the raw tables registered as views under their names and are
used by the tests as an independent statement of each query.  Votes are
written as exact decimal comparisons (``up_sum > down_sum`` for an index
above 50, ``(close - ll) * 100 > (hh - ll) * 80`` for %K above 80,
``close > tdac`` for a rising ten-bar mean).
"""

# Current valid bars with their positions and the stage A windows.
BARS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) AS rn
    FROM daily_bars) WHERE rn = 1),
bars AS (
  SELECT symbol, trade_date, open, high, low, close, adj_close, volume, loaded_at
  FROM latest
  WHERE close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND close > 0 AND low <= high),
a AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS i,
    lag(close, 1) OVER (PARTITION BY symbol ORDER BY trade_date) AS yc,
    lag(close, 10) OVER (PARTITION BY symbol ORDER BY trade_date) AS tdac,
    min(low) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ll,
    max(high) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS hh,
    CAST(sum(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS DOUBLE)
      / count(*) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma
  FROM bars)
"""


def _trimmed(take_filter: str) -> str:
    """Stages B-E over the rows kept by ``take_filter``."""
    return f"""
t AS (SELECT *, close > yc AS up FROM a WHERE i >= 10 {take_filter}),
c AS (
  SELECT *,
    CAST(sum(CASE WHEN up THEN close ELSE 0 END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS up_sum,
    CAST(sum(CASE WHEN up THEN 0 ELSE close END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS down_sum,
    CAST(sum(CASE WHEN up THEN coalesce(volume, 0) ELSE -coalesce(volume, 0) END) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
  FROM t),
d AS (
  SELECT *,
    lag(obv) OVER (PARTITION BY symbol ORDER BY trade_date) AS obv_prev,
    CASE WHEN down_sum <> 0 THEN 100.0 - 100.0 / (CAST(up_sum AS DOUBLE) / CAST(down_sum AS DOUBLE) + 1.0) END AS rsi,
    CASE WHEN hh <> ll THEN CAST(close - ll AS DOUBLE) / CAST(hh - ll AS DOUBLE) * 100.0 END AS k
  FROM c),
v AS (
  SELECT *,
    CASE WHEN obv > obv_prev THEN 1 ELSE 0 END AS obv_pred,
    CASE WHEN close > tdac THEN 1 ELSE 0 END AS pmo_pred,
    CASE WHEN down_sum > 0 AND up_sum > down_sum THEN 1 ELSE 0 END AS rsi_pred,
    CASE WHEN hh > ll AND (close - ll) * 100 > (hh - ll) * 80 THEN 1 ELSE 0 END AS k_pred,
    CASE WHEN close > tdac THEN 1 ELSE 0 END AS ma_pred
  FROM d),
s AS (
  SELECT *, obv_pred + pmo_pred + rsi_pred + k_pred + ma_pred AS p FROM v),
x AS (
  SELECT *,
    CASE WHEN p = 5 THEN 1 WHEN p <= 1 THEN -1 ELSE 0 END AS signal,
    CASE WHEN up THEN 1 ELSE -1 END AS label
  FROM s),
idx AS (
  SELECT symbol, trade_date, obv, obv_pred, close, tdac, pmo_pred, rsi_pred, k_pred, ma_pred,
    p, signal, label, signal * label AS spike,
    CASE WHEN signal * label > 0 THEN 1 ELSE 0 END AS correct,
    CASE WHEN signal * label < 0 THEN -1 ELSE 0 END AS error
  FROM x WHERE i >= 11)
"""


CAPPED = "WITH " + BARS_CTE + "," + _trimmed("AND i <= 409")
UNCAPPED = "WITH " + BARS_CTE + "," + _trimmed("")

LOAD_BARS_SQL = "WITH " + BARS_CTE + "SELECT symbol, trade_date, open, high, low, close, adj_close, volume, loaded_at FROM bars"

QUARANTINE_BARS_SQL = "WITH " + BARS_CTE + """
SELECT symbol, trade_date, loaded_at,
  CASE WHEN close IS NULL OR low IS NULL OR high IS NULL THEN 'null_price'
       WHEN close <= 0 THEN 'non_positive_close'
       ELSE 'inverted_range' END AS reason
FROM latest
WHERE NOT (close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND close > 0 AND low <= high)
"""

LAGGED_CLOSE_SQL = "WITH " + BARS_CTE + "SELECT symbol, trade_date, close, yc, tdac FROM a"

ROLLING_EXTREMES_SQL = "WITH " + BARS_CTE + "SELECT symbol, trade_date, ll, hh FROM a"

MOVING_AVERAGE_SQL = "WITH " + BARS_CTE + "SELECT symbol, trade_date, ma FROM a"

TRIM_SERIES_SQL = "WITH " + BARS_CTE + "SELECT symbol, trade_date, close, i AS pos FROM a WHERE i >= 10 AND i < 410"

PRICE_CHANGE_SQL = "WITH " + BARS_CTE + """
SELECT symbol, trade_date, CAST(close - yc AS DECIMAL(18,4)) AS change,
  CASE WHEN close > yc THEN 1 ELSE 0 END AS up
FROM a WHERE i >= 1
"""

UP_DOWN_SUMS_SQL = CAPPED + "SELECT symbol, trade_date, up_sum, down_sum FROM c"

RSI_SQL = CAPPED + "SELECT symbol, trade_date, rsi, rsi_pred FROM v"

MOMENTUM_SQL = "WITH " + BARS_CTE + """
SELECT symbol, trade_date, CAST(close - tdac AS DECIMAL(18,4)) AS pmo,
  CASE WHEN close > tdac THEN 1 ELSE 0 END AS pmo_pred
FROM a WHERE i BETWEEN 11 AND 410
"""

STOCHASTIC_K_SQL = CAPPED + "SELECT symbol, trade_date, k, k_pred FROM v"

ON_BALANCE_VOLUME_SQL = CAPPED + "SELECT symbol, trade_date, volume, obv FROM c"

OBV_SIGNAL_SQL = CAPPED + "SELECT symbol, trade_date, obv, obv_pred FROM v WHERE i >= 11"

MA_SIGNAL_SQL = CAPPED + "SELECT symbol, trade_date, ma, ma_pred FROM v WHERE i >= 11"

INDICATOR_TABLE_SQL = CAPPED + "SELECT symbol, trade_date, close, tdac, obv, rsi, k, ma FROM v WHERE i >= 11"

VOTE_SIGNAL_SQL = CAPPED + """
SELECT symbol, trade_date, obv_pred, pmo_pred, rsi_pred, k_pred, ma_pred, p, signal
FROM x WHERE i >= 11
"""

PRICE_INDEX_SQL = CAPPED + "SELECT * FROM idx"

PRICE_INDEX_FULL_HISTORY_SQL = UNCAPPED + "SELECT * FROM idx"

LATEST_SIGNALS_SQL = UNCAPPED + """
SELECT symbol, trade_date, close, p, signal FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS r FROM idx)
WHERE r = 1
"""

DAILY_SIGNAL_BREADTH_SQL = UNCAPPED + """
SELECT trade_date, count(*) AS n_symbols,
  count(*) FILTER (WHERE signal = 1) AS n_buy,
  count(*) FILTER (WHERE signal = -1) AS n_sell,
  count(*) FILTER (WHERE signal = 0) AS n_hold,
  count(*) FILTER (WHERE signal = 1) - count(*) FILTER (WHERE signal = -1) AS net
FROM idx GROUP BY trade_date
"""

SIGNAL_SCORECARD_SQL = CAPPED + """
SELECT symbol, count(*) AS n_rows,
  count(*) FILTER (WHERE signal = 1) AS n_buy,
  count(*) FILTER (WHERE signal = -1) AS n_sell,
  count(*) FILTER (WHERE correct = 1) AS n_correct,
  count(*) FILTER (WHERE error = -1) AS n_error,
  CASE WHEN count(*) FILTER (WHERE correct = 1) + count(*) FILTER (WHERE error = -1) > 0
       THEN count(*) FILTER (WHERE correct = 1) * 1.0
            / (count(*) FILTER (WHERE correct = 1) + count(*) FILTER (WHERE error = -1)) END AS hit_rate
FROM idx GROUP BY symbol
"""

TRAINING_TABLE_SQL = CAPPED + """
SELECT symbol, trade_date, adj_close, close, open, yc, tdac, ll, hh, ma, volume, obv, rsi, k
FROM d WHERE i >= 17
"""

PREVIEW_FIRST_ROWS_SQL = "WITH " + BARS_CTE + """
SELECT symbol, trade_date, open, high, low, close, adj_close, volume, loaded_at
FROM bars ORDER BY symbol, trade_date LIMIT 10
"""

NEXT_DAY_SCORECARD_SQL = UNCAPPED + """,
paired AS (
  SELECT symbol, signal, lead(label) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_label FROM idx)
SELECT symbol, count(*) AS n_calls, count(*) FILTER (WHERE signal = next_label) AS n_right,
  count(*) FILTER (WHERE signal = next_label) * 1.0 / count(*) AS next_day_hit_rate
FROM paired WHERE signal <> 0 AND next_label IS NOT NULL GROUP BY symbol
"""

QUARANTINE_SUMMARY_SQL = "WITH q AS (" + QUARANTINE_BARS_SQL + """)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, reason, count(*) AS n_bars
FROM q GROUP BY ALL
"""
