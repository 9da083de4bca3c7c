"""DuckDB statements stating what the queries of ``plans.direction`` return."""

from tickerlens.plans.prices_sql import UNCAPPED

SIGNAL_CHANGES_SQL = UNCAPPED + """
SELECT symbol, trade_date, close, old_signal, signal
FROM (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) AS old_signal FROM idx)
WHERE old_signal <> signal
"""

SIGNAL_BACKTEST_SQL = UNCAPPED + """,
h AS (
  SELECT *, coalesce(last_value(nullif(signal, 0) IGNORE NULLS) OVER w = 1, false) AS held,
    CAST(close AS DOUBLE) / CAST(lag(close) OVER w AS DOUBLE) AS move
  FROM idx WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
b AS (
  SELECT *, coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY trade_date), false) AS held_before FROM h),
acc AS (
  SELECT *, product(CASE WHEN held_before THEN move ELSE 1 END) OVER (PARTITION BY symbol ORDER BY trade_date) AS account FROM b),
top AS (SELECT *, max(account) OVER (PARTITION BY symbol ORDER BY trade_date) AS highest FROM acc)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (held AND NOT held_before) AS n_buys,
  count(*) FILTER (held_before) AS n_held, arg_max(account, trade_date) AS strategy_value,
  CAST(arg_max(close, trade_date) AS DOUBLE) / CAST(arg_min(close, trade_date) AS DOUBLE) AS hold_value,
  min(account / highest) AS worst_dip
FROM top GROUP BY symbol
"""

DIRECTION_EXAMPLES_SQL = UNCAPPED + r""",
days AS (
  SELECT *, CAST(trade_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_end FROM (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close FROM idx)
  WHERE next_close IS NOT NULL),
deliveries AS (
  SELECT DISTINCT ON (id, received_at) id, received_at, text,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts
  FROM statuses),
ends AS (SELECT DISTINCT trade_date, day_end FROM days),
known AS (
  SELECT e.trade_date, d.id, arg_max(d, d.received_at) AS d
  FROM ends e JOIN (SELECT * FROM deliveries WHERE id IN (
    SELECT id FROM deliveries WHERE ts IS NOT NULL)) d ON d.received_at < e.day_end
  WHERE e.trade_date >= DATE '2023-09-01'
  GROUP BY ALL),
posts AS (
  SELECT trade_date, id, d.text AS text FROM known WHERE CAST(d.ts AT TIME ZONE 'UTC' AS DATE) = trade_date),
runs AS (SELECT trade_date, id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM posts),
scores AS (
  SELECT trade_date, id, sign(sum(weight)) AS mood FROM runs JOIN sentiment_lexicon USING (word) GROUP BY ALL),
tags AS (
  SELECT trade_date, id, unnest(list_distinct(regexp_extract_all(upper(text), '\$[A-Z]+'))) AS tag FROM posts),
nets AS (SELECT trade_date, tag[2:] AS symbol, sum(mood) AS net FROM tags JOIN scores USING (trade_date, id) GROUP BY ALL),
filed AS (
  SELECT upper(trim(ticker)) AS symbol, fiscal_year, filed_at, accession_no,
    CASE WHEN long_term_debt / nullif(total_equity, 0) >= 2 AND cash / nullif(current_liabilities, 0) < 1
          AND current_assets / nullif(current_liabilities, 0) < 1 AND net_cash_flow / nullif(long_term_debt, 0) < 1 THEN 'bad'
         WHEN long_term_debt / nullif(total_equity, 0) < 2 AND cash / nullif(current_liabilities, 0) >= 1
          AND current_assets / nullif(current_liabilities, 0) >= 1 AND net_cash_flow / nullif(long_term_debt, 0) >= 1 THEN 'good'
         ELSE 'none' END AS screen
  FROM filings),
current AS (
  SELECT d.symbol, d.trade_date, arg_max(f.screen, (f.fiscal_year, f.filed_at, f.accession_no)) AS screen
  FROM days d JOIN filed f ON f.symbol = d.symbol AND f.filed_at < d.day_end GROUP BY ALL)
SELECT d.symbol, d.trade_date, obv_pred, pmo_pred, rsi_pred, k_pred, ma_pred,
  CASE WHEN (SELECT min(received_at) FROM statuses) < day_end THEN CAST(coalesce(n.net, 0) AS BIGINT) END AS net,
  coalesce(c.screen, 'none') AS screen, CASE WHEN next_close > close THEN 1 ELSE 0 END AS rose
FROM days d LEFT JOIN nets n USING (symbol, trade_date) LEFT JOIN current c USING (symbol, trade_date)
"""
