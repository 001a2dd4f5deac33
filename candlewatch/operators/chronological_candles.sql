-- Stored rows numbered oldest first per symbol (DuckDB), used to check chronological_candles.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS INTEGER) AS position,
  CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS rows
FROM daily_candles
