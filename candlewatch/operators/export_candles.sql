-- Stored rows under the feed's field names (DuckDB), used to check export_candles.
SELECT symbol, strftime(trade_date, '%Y-%m-%d') || ' 00:00:00' AS candle_date_time_kst,
  CAST(trade_date AS TIMESTAMP) AS chart_date, open_price AS opening_price, high_price, low_price,
  close_price AS trade_price, volume AS candle_acc_trade_volume
FROM daily_candles
