-- Up, down or flat per stored candle (DuckDB), used to check candle_direction.
SELECT symbol, trade_date,
  CASE WHEN close_price > open_price THEN 'up' WHEN close_price < open_price THEN 'down' ELSE 'flat' END AS direction
FROM daily_candles
