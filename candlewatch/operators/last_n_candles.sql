-- Newest 120 stored rows per symbol (DuckDB), used to check last_n_candles.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rk FROM daily_candles)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS position
FROM r WHERE rk <= 120
