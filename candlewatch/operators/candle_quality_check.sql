-- Stored rows that break a price rule (DuckDB), used to check candle_quality_check.
SELECT symbol, trade_date, 'zero_price' AS reason FROM daily_candles WHERE open_price = 0 OR high_price = 0 OR low_price = 0 OR close_price = 0
UNION ALL SELECT symbol, trade_date, 'high_below_low' FROM daily_candles WHERE high_price < low_price
UNION ALL SELECT symbol, trade_date, 'high_below_body' FROM daily_candles WHERE high_price < greatest(open_price, close_price)
UNION ALL SELECT symbol, trade_date, 'low_above_body' FROM daily_candles WHERE low_price > least(open_price, close_price)
UNION ALL SELECT symbol, trade_date, 'negative_volume' FROM daily_candles WHERE volume < 0
