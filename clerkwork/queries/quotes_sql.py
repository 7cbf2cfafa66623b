"""DuckDB SQL equivalents of the queries in ``queries.quotes``."""

_LAST_TRADING_DAY = (
    "(SELECT max(trade_date) FROM symbol_quotes WHERE trade_date <= DATE '2024-03-10')"
)


def _portfolio_quotes_sql(date_predicate: str) -> str:
    return f"""
WITH covered AS (SELECT * FROM symbol_quotes WHERE trade_date {date_predicate})
SELECT * EXCLUDE (provider_error) FROM portfolio_symbols JOIN covered USING (symbol)
WHERE symbol NOT IN (SELECT symbol FROM covered WHERE provider_error IS NOT NULL)
"""


PORTFOLIO_LAST_QUOTES = _portfolio_quotes_sql(f"= {_LAST_TRADING_DAY}")

PORTFOLIO_QUOTE_HISTORY = _portfolio_quotes_sql(
    "BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"
)

PORTFOLIO_QUOTE_FAILURES = f"""
WITH last_day AS (SELECT * FROM symbol_quotes WHERE trade_date = {_LAST_TRADING_DAY}),
earlier AS (SELECT * FROM symbol_quotes WHERE trade_date < {_LAST_TRADING_DAY}),
judged AS (
    SELECT p.*,
           CASE WHEN symbol IN (SELECT symbol FROM last_day WHERE provider_error IS NOT NULL) THEN 'error'
                WHEN symbol IN (SELECT symbol FROM last_day) THEN NULL
                WHEN symbol IN (SELECT symbol FROM earlier) THEN 'stale'
                ELSE 'unknown' END AS reason,
           (SELECT max(trade_date) FROM earlier e WHERE e.symbol = p.symbol AND provider_error IS NULL)
               AS last_good_date
    FROM portfolio_symbols p
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

PORTFOLIO_YEAR_RETURNS = """
WITH growths AS (
    SELECT symbol, year(trade_date)::INT AS year,
           last(close_price ORDER BY trade_date, quoted_at) / first(close_price ORDER BY trade_date, quoted_at)
               AS growth
    FROM symbol_quotes WHERE provider_error IS NULL AND isfinite(close_price) AND close_price > 0
    GROUP BY ALL
)
SELECT portfolio_id, year, count(*) AS entries, avg(growth) AS mean_growth
FROM portfolio_symbols JOIN growths USING (symbol) GROUP BY ALL
"""

SYMBOL_TRADING_RANGES = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS market_day FROM symbol_quotes),
quoted AS (
    SELECT symbol, trade_date, market_day - dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date) AS run
    FROM numbered WHERE provider_error IS NULL AND close_price IS NOT NULL
)
SELECT symbol, min(trade_date) AS range_start, max(trade_date) AS range_end,
       count(DISTINCT trade_date)::INT AS trading_days
FROM quoted GROUP BY symbol, run
"""

QUOTE_STORE_UPSERT = """
SELECT * EXCLUDE (provider_error) FROM symbol_quotes WHERE provider_error IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quoted_at DESC) = 1
"""

STREAM_LAST_QUOTES = """
SELECT symbol, trade_date, quoted_at, close_price, volume, portfolios
FROM symbol_quotes
JOIN (SELECT symbol, count(DISTINCT portfolio_id) AS portfolios FROM portfolio_symbols GROUP BY ALL) USING (symbol)
WHERE provider_error IS NULL AND close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, quoted_at DESC) = 1
"""
