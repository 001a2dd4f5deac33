-- Stored rows of the trailing 365 calendar days (DuckDB), used to check period_candles.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS position
FROM daily_candles WHERE trade_date >= DATE '2025-02-28' - 365
