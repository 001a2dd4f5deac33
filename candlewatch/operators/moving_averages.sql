-- Row-window moving averages of the stored close (DuckDB), used to check moving_averages.
SELECT symbol, trade_date, close_price,
  CASE WHEN row_number() OVER w >= 5 THEN CAST(sum(CAST(close_price AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) / 5 END AS ma5,
  CASE WHEN row_number() OVER w >= 20 THEN CAST(sum(CAST(close_price AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE) / 20 END AS ma20,
  CASE WHEN row_number() OVER w >= 60 THEN CAST(sum(CAST(close_price AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS DOUBLE) / 60 END AS ma60,
  CASE WHEN row_number() OVER w >= 120 THEN CAST(sum(CAST(close_price AS DECIMAL(38,18))) OVER (w ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS DOUBLE) / 120 END AS ma120
FROM daily_candles WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
