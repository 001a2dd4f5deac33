-- Rows the polls add for days the table lacks (DuckDB), used to check insert_new_days.
WITH polls AS (
    SELECT DISTINCT seq, symbol, polled_at, landed_at, status, body FROM quote_polls
), first_elem AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                   THEN json_extract(body, '$[0]') END AS e0
    FROM polls
), texts AS (
    SELECT seq, symbol, polled_at, landed_at, status, e0,
           json_extract_string(e0, '$.opening_price') AS o_t,
           json_extract_string(e0, '$.high_price') AS h_t,
           json_extract_string(e0, '$.low_price') AS l_t,
           json_extract_string(e0, '$.trade_price') AS c_t,
           json_extract_string(e0, '$.candle_acc_trade_volume') AS v_t,
           substr(json_extract_string(e0, '$.candle_date_time_kst'), 1, 10) AS d_t
    FROM first_elem
), typed AS (
    SELECT seq, symbol, polled_at, landed_at, status,
           CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(d_t AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(o_t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(o_t AS DOUBLE) END AS open_price,
           CASE WHEN regexp_full_match(h_t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(h_t AS DOUBLE) END AS high_price,
           CASE WHEN regexp_full_match(l_t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(l_t AS DOUBLE) END AS low_price,
           CASE WHEN regexp_full_match(c_t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(c_t AS DOUBLE) END AS close_price,
           CASE WHEN regexp_full_match(v_t, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(v_t AS DOUBLE) END AS volume
    FROM texts
),
snapshots AS (
SELECT seq, symbol, polled_at, landed_at, trade_date, open_price, high_price, low_price, close_price, volume
FROM typed
WHERE status = 200 AND trade_date IS NOT NULL
  AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
  AND isfinite(close_price) AND isfinite(volume)
)
SELECT s.symbol, s.trade_date, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
       s.polled_at AS last_polled_at, s.seq AS last_seq
FROM snapshots s
WHERE NOT EXISTS (SELECT 1 FROM daily_candles d WHERE d.symbol = s.symbol AND d.trade_date = s.trade_date)
QUALIFY row_number() OVER (PARTITION BY s.symbol, s.trade_date ORDER BY s.polled_at, s.seq) = 1
