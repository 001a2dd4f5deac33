-- Trailing-range max of stored high_price per symbol as of the report date (DuckDB), used to check period_high.
WITH symbols AS (SELECT DISTINCT symbol FROM daily_candles),
horizons AS (SELECT unnest([5, 20, 60, 120]) AS days)
SELECT s.symbol, h.days, nullif((SELECT max(d.high_price) FROM daily_candles d
        WHERE d.symbol = s.symbol AND d.trade_date >= DATE '2025-02-28' - h.days), 0) AS period_high
FROM symbols s CROSS JOIN horizons h
