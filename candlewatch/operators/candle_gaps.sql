-- Runs of missing calendar days inside each stored history (DuckDB), used to check candle_gaps.
WITH n AS (
  SELECT symbol, trade_date, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS nxt FROM daily_candles)
SELECT symbol, trade_date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - trade_date - 1 AS INTEGER) AS missing_days
FROM n WHERE nxt - trade_date > 1
