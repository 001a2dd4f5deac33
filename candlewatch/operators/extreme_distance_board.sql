-- Latest close against period highs and lows per symbol (DuckDB), used to check extreme_distance_board.
WITH e AS (SELECT symbol, nullif(max(high_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 5), 0) AS high_5,
  nullif(max(high_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 20), 0) AS high_20,
  nullif(max(high_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 60), 0) AS high_60,
  nullif(max(high_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 120), 0) AS high_120,
  nullif(min(low_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 5), 0) AS low_5,
  nullif(min(low_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 20), 0) AS low_20,
  nullif(min(low_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 60), 0) AS low_60,
  nullif(min(low_price) FILTER (WHERE trade_date >= DATE '2025-02-28' - 120), 0) AS low_120,
  arg_max(close_price, trade_date) FILTER (WHERE trade_date <= DATE '2025-02-28') AS last_close
FROM daily_candles GROUP BY symbol)
SELECT symbol, last_close, (last_close - high_5) / high_5 * 100 AS pct_high_5, (last_close - high_20) / high_20 * 100 AS pct_high_20, (last_close - high_60) / high_60 * 100 AS pct_high_60, (last_close - high_120) / high_120 * 100 AS pct_high_120, (last_close - low_5) / low_5 * 100 AS pct_low_5, (last_close - low_20) / low_20 * 100 AS pct_low_20, (last_close - low_60) / low_60 * 100 AS pct_low_60, (last_close - low_120) / low_120 * 100 AS pct_low_120
FROM e
