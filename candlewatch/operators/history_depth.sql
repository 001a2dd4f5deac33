-- Stored rows per trailing range per symbol (DuckDB), used to check history_depth.
SELECT symbol,
  count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 5) AS rows_5, count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 20) AS rows_20,
  count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 60) AS rows_60, count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 120) AS rows_120,
  count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 365) AS rows_365,
  least(count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 365), 120) AS chart_rows,
  count(*) FILTER (WHERE trade_date >= DATE '2025-02-28' - 365) >= 120 AS ma120_ready
FROM daily_candles GROUP BY symbol
