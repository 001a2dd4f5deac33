-- Stored candle of every symbol on the report date (DuckDB), used to check candle_on_date.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume
FROM daily_candles WHERE trade_date = DATE '2025-02-28'
