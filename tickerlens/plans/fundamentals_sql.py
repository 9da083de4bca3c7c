"""DuckDB statements stating what the fundamentals queries return."""

from tickerlens.plans.prices_sql import UNCAPPED

FILINGS_CTE = """
cleaned AS (
  SELECT * REPLACE (upper(trim(ticker)) AS ticker) FROM filings),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, fiscal_year
                                 ORDER BY filed_at DESC, accession_no DESC) AS rn
    FROM cleaned) WHERE rn = 1),
ratios AS (
  SELECT ticker, fiscal_year,
    CASE WHEN current_liabilities <> 0 THEN cash / current_liabilities END AS cash_ratio,
    CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END AS current_ratio,
    CASE WHEN total_equity <> 0 THEN long_term_debt / total_equity END AS debt_ratio,
    CASE WHEN long_term_debt <> 0 THEN net_cash_flow / long_term_debt END AS cash_by_debt
  FROM cur),
screened AS (
  SELECT CASE WHEN debt_ratio >= 2 AND cash_ratio < 1 AND current_ratio < 1 AND cash_by_debt < 1 THEN 'bad'
              WHEN debt_ratio < 2 AND cash_ratio >= 1 AND current_ratio >= 1 AND cash_by_debt >= 1 THEN 'good'
         END AS screen, *
  FROM ratios)
"""

LOAD_FILINGS_SQL = "WITH " + FILINGS_CTE + """
SELECT accession_no, ticker, fiscal_year, period_end, form, filed_at, cash, current_assets,
  current_liabilities, long_term_debt, total_equity, net_cash_flow
FROM cur
"""

FUNDAMENTAL_RATIOS_SQL = "WITH " + FILINGS_CTE + "SELECT * FROM ratios"

SCREEN_BAD_SQL = "WITH " + FILINGS_CTE + "SELECT * EXCLUDE (screen) FROM screened WHERE screen = 'bad'"

SCREEN_GOOD_SQL = "WITH " + FILINGS_CTE + "SELECT * EXCLUDE (screen) FROM screened WHERE screen = 'good'"

FUNDAMENTALS_SCREEN_JOB_SQL = "WITH " + FILINGS_CTE + "SELECT * FROM screened WHERE screen IS NOT NULL"

SCREENED_SIGNALS_SQL = UNCAPPED + "," + FILINGS_CTE + """,
last_year AS (SELECT ticker, max(fiscal_year) AS fiscal_year FROM ratios GROUP BY ticker),
last_signal AS (
  SELECT symbol, trade_date, signal FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS r FROM idx)
  WHERE r = 1)
SELECT s.ticker, s.fiscal_year, s.screen, l.trade_date, l.signal
FROM screened s
JOIN last_year y ON s.ticker = y.ticker AND s.fiscal_year = y.fiscal_year
JOIN last_signal l ON l.symbol = s.ticker
WHERE s.screen IS NOT NULL
"""
