-- Poll outcome counts per symbol and Korean poll day (DuckDB), used to check feed_health_daily.
WITH polls AS (
    SELECT DISTINCT seq, symbol, polled_at, landed_at, status, body FROM quote_polls
), parsed AS (
    SELECT *, json_valid(body) AS ok_json, CASE WHEN json_valid(body) THEN json_type(body) END AS jtype FROM polls
), first_elem AS (
    SELECT *, CASE WHEN jtype = 'ARRAY' THEN json_array_length(body) END AS n_elements,
           CASE WHEN jtype = 'ARRAY' THEN json_extract(body, '$[0]') END AS e0 FROM parsed
), fields AS (
    SELECT *, CASE WHEN regexp_full_match(json_extract_string(e0, '$.opening_price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(json_extract_string(e0, '$.opening_price') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e0, '$.opening_price') AS DOUBLE) END AS f_opening_price, CASE WHEN regexp_full_match(json_extract_string(e0, '$.high_price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(json_extract_string(e0, '$.high_price') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e0, '$.high_price') AS DOUBLE) END AS f_high_price, CASE WHEN regexp_full_match(json_extract_string(e0, '$.low_price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(json_extract_string(e0, '$.low_price') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e0, '$.low_price') AS DOUBLE) END AS f_low_price, CASE WHEN regexp_full_match(json_extract_string(e0, '$.trade_price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(json_extract_string(e0, '$.trade_price') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e0, '$.trade_price') AS DOUBLE) END AS f_trade_price, CASE WHEN regexp_full_match(json_extract_string(e0, '$.candle_acc_trade_volume'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(json_extract_string(e0, '$.candle_acc_trade_volume') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e0, '$.candle_acc_trade_volume') AS DOUBLE) END AS f_candle_acc_trade_volume,
           CASE WHEN regexp_full_match(substr(json_extract_string(e0, '$.candle_date_time_kst'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(substr(json_extract_string(e0, '$.candle_date_time_kst'), 1, 10) AS DATE) END AS f_day
    FROM first_elem
), classified AS (
    SELECT *, CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
                   WHEN body IS NULL OR NOT ok_json THEN 'invalid_json' WHEN jtype <> 'ARRAY' THEN 'not_array'
                   WHEN n_elements = 0 THEN 'empty'
                   WHEN f_opening_price IS NULL OR f_high_price IS NULL OR f_low_price IS NULL OR f_trade_price IS NULL
                        OR f_candle_acc_trade_volume IS NULL OR f_day IS NULL THEN 'bad_candle'
                   ELSE 'ok' END AS class
    FROM fields
)
SELECT symbol, CAST(polled_at + INTERVAL 9 HOUR AS DATE) AS poll_day, count(*) AS polls,
  count(*) FILTER (WHERE class = 'ok') AS ok, count(*) FILTER (WHERE class = 'no_response') AS no_response,
  count(*) FILTER (WHERE class = 'http_error') AS http_error, count(*) FILTER (WHERE class = 'invalid_json') AS invalid_json,
  count(*) FILTER (WHERE class = 'not_array') AS not_array, count(*) FILTER (WHERE class = 'empty') AS empty,
  count(*) FILTER (WHERE class = 'bad_candle') AS bad_candle,
  count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(polled_at) > 60000000) AS late
FROM classified GROUP BY 1, 2
