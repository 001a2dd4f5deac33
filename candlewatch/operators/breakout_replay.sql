-- Every breakout alert of successive once-per-poll runs (DuckDB), used to check breakout_replay.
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
),
joined AS (
    SELECT s.*, d.symbol IS NOT NULL AS stored_exists, d.high_price AS stored_high,
           d.low_price AS stored_low, d.last_polled_at AS s_lp, d.last_seq AS s_ls
    FROM snapshots s LEFT JOIN daily_candles d USING (symbol, trade_date)
), kept AS (
    SELECT * FROM joined
    WHERE s_lp IS NULL OR polled_at > s_lp OR (polled_at = s_lp AND seq > s_ls)
), ordered AS (
    SELECT *, lag(seq) OVER w AS p_seq, lag(high_price) OVER w AS p_high,
           lag(low_price) OVER w AS p_low
    FROM kept WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY polled_at, seq)
), states AS (
    SELECT *, CASE WHEN p_seq IS NOT NULL THEN p_high ELSE stored_high END AS prev_high,
           CASE WHEN p_seq IS NOT NULL THEN p_low ELSE stored_low END AS prev_low,
           (p_seq IS NOT NULL OR stored_exists) AS has_state
    FROM ordered
)
SELECT seq, 'HIGH' AS alert_type, symbol, trade_date, polled_at, close_price AS price, prev_high, prev_low
FROM states WHERE has_state AND close_price > prev_high
UNION ALL
SELECT seq, 'LOW' AS alert_type, symbol, trade_date, polled_at, close_price AS price, prev_high, prev_low
FROM states WHERE has_state AND close_price < prev_low
