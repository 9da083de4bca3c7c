"""DuckDB statements for posts beside prices.  The session time zone must be UTC."""

from tickerlens.plans.posts_sql import POSTS_CTE
from tickerlens.plans.prices_sql import BARS_CTE

DAILY_CTE = "WITH " + BARS_CTE + "," + POSTS_CTE + """,
tagged AS (
  SELECT substring(tag, 2) AS symbol, CAST(created_at AS DATE) AS trade_date, sentiment
  FROM (SELECT *, unnest(tags) AS tag FROM posts) WHERE created_at IS NOT NULL),
dcounts AS (
  SELECT symbol, trade_date,
    count(*) FILTER (WHERE sentiment = 'positive') AS n_pos,
    count(*) FILTER (WHERE sentiment = 'negative') AS n_neg,
    count(*) FILTER (WHERE sentiment = 'neutral') AS n_neutral
  FROM tagged GROUP BY ALL),
changes AS (
  SELECT symbol, trade_date, close,
    CAST(close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS DECIMAL(18,4)) AS change
  FROM bars),
daily AS (
  SELECT d.symbol, d.trade_date, d.n_pos, d.n_neg, d.n_neutral, d.n_pos - d.n_neg AS net, c.close, c.change
  FROM dcounts d JOIN changes c ON c.symbol = d.symbol AND c.trade_date = d.trade_date)
"""

SENTIMENT_PRICE_DAILY_SQL = DAILY_CTE + "SELECT * FROM daily"

SENTIMENT_PRICE_CORRELATION_SQL = DAILY_CTE + """
SELECT symbol, count(*) AS n_days,
  CASE WHEN count(*) >= 3 AND var_pop(CAST(net AS DOUBLE)) > 0 AND var_pop(CAST(change AS DOUBLE)) > 0
       THEN corr(CAST(net AS DOUBLE), CAST(change AS DOUBLE)) END AS corr
FROM daily WHERE change IS NOT NULL GROUP BY symbol
"""
