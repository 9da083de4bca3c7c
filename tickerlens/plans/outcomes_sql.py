"""DuckDB statements stating what the queries of ``plans.outcomes`` return."""

from tickerlens.plans.prices_sql import BARS_CTE

MARKET_COMPARISON_SQL = "WITH " + BARS_CTE + """,
m AS (SELECT symbol, trade_date, close, yc, ln(CAST(close AS DOUBLE) / CAST(yc AS DOUBLE)) AS own FROM a WHERE yc IS NOT NULL),
k AS (SELECT trade_date, avg(own) AS market FROM m GROUP BY trade_date),
g AS (
  SELECT symbol, count(*) AS n_days, CAST(arg_max(close, trade_date) AS DOUBLE) / CAST(arg_min(yc, trade_date) AS DOUBLE) AS growth,
    exp(sum(market)) AS market_growth, covar_pop(own, market) AS c, var_pop(market) AS v, var_pop(own) AS o,
    count(*) >= 3 AND max(market) > min(market) AS enough, max(own) > min(own) AS varies
  FROM m JOIN k USING (trade_date) GROUP BY symbol)
SELECT symbol, n_days, growth, market_growth, CASE WHEN enough THEN c / v END AS beta,
  CASE WHEN enough AND varies THEN c / sqrt(v * o) END AS corr
FROM g
"""

AUTHOR_TRACK_RECORD_SQL = "WITH " + BARS_CTE + r""",
f AS (
  SELECT id, text, "user".screen_name AS author,
    CASE WHEN regexp_matches(created_at, '^(?i)(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
         THEN try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y') END AS ts
  FROM (SELECT DISTINCT ON (id) * FROM statuses ORDER BY id, received_at)),
p AS (SELECT id, text, author, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM f WHERE author IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM p),
s AS (SELECT id, sign(sum(weight)) AS mood FROM w JOIN sentiment_lexicon USING (word) GROUP BY id),
t AS (SELECT id, author, day, unnest(list_distinct(regexp_extract_all(upper(text), '\$[A-Z]+')))[2:] AS symbol FROM p),
c AS (SELECT author, symbol, day, sum(mood) AS net FROM t JOIN s USING (id) GROUP BY ALL HAVING sum(mood) <> 0),
j AS (
  SELECT c.*, (SELECT close FROM bars b WHERE b.symbol = c.symbol AND b.trade_date <= c.day ORDER BY trade_date DESC LIMIT 1) AS before,
    (SELECT close FROM bars b WHERE b.symbol = c.symbol AND b.trade_date > c.day ORDER BY trade_date LIMIT 1) AS after
  FROM c)
SELECT author, count(*) AS n_calls, count(*) FILTER ((net > 0) = (after > before)) AS n_right,
  count(*) FILTER ((net > 0) = (after > before)) / count(*) AS hit_rate
FROM j WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY author
"""

SCREEN_OUTCOME_SQL = "WITH " + BARS_CTE + """,
f AS (
  SELECT upper(trim(ticker)) AS symbol, fiscal_year, filed_at, accession_no, CAST(filed_at AS DATE) AS filed,
    long_term_debt / nullif(total_equity, 0) AS debt, cash / nullif(current_liabilities, 0) AS liquid,
    current_assets / nullif(current_liabilities, 0) AS assets, net_cash_flow / nullif(long_term_debt, 0) AS flow
  FROM filings),
o AS (
  SELECT *, CASE WHEN debt >= 2 AND liquid < 1 AND assets < 1 AND flow < 1 THEN 'bad'
                 WHEN debt < 2 AND liquid >= 1 AND assets >= 1 AND flow >= 1 THEN 'good' ELSE 'none' END AS screen
  FROM (SELECT DISTINCT ON (symbol, fiscal_year) * FROM f ORDER BY symbol, fiscal_year, filed_at, accession_no)),
b AS (SELECT o.*, (SELECT min(trade_date) FROM bars WHERE bars.symbol = o.symbol AND trade_date > filed) AS bought FROM o),
s AS (
  SELECT b.*, (SELECT max(trade_date) FROM bars WHERE bars.symbol = b.symbol AND trade_date <= bought + 365) AS sold
  FROM b WHERE bought <= filed + 30 AND bought + 365 <= (SELECT max(trade_date) FROM bars)),
g AS (
  SELECT s.fiscal_year, s.screen, CAST(y.close AS DOUBLE) / CAST(x.close AS DOUBLE) - 1 AS gain
  FROM s JOIN bars x ON x.symbol = s.symbol AND x.trade_date = bought JOIN bars y ON y.symbol = s.symbol AND y.trade_date = sold)
SELECT fiscal_year, screen, count(*) AS n, count(*) FILTER (gain > 0) AS n_up, avg(gain) AS mean_gain, median(gain) AS median_gain
FROM g GROUP BY fiscal_year, screen
"""
