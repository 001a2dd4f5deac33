-- The candle table as it stood at the cutoff (DuckDB), used to check candles_as_of.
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
folds AS (
    SELECT symbol, trade_date,
           arg_min(open_price, (polled_at, seq)) AS first_open,
           arg_max(high_price, (polled_at, seq)) AS l_high, arg_max(low_price, (polled_at, seq)) AS l_low,
           arg_max(close_price, (polled_at, seq)) AS l_close, arg_max(volume, (polled_at, seq)) AS l_volume,
           max((polled_at, seq)) AS l_key
    FROM snapshots WHERE polled_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY symbol, trade_date
), merged AS (
    SELECT coalesce(d.symbol, f.symbol) AS symbol, coalesce(d.trade_date, f.trade_date) AS trade_date,
           CASE WHEN d.symbol IS NULL THEN 'insert'
                WHEN f.symbol IS NOT NULL AND (d.last_polled_at IS NULL OR f.l_key > (d.last_polled_at, d.last_seq)) THEN 'update'
                ELSE 'keep' END AS action,
           d.open_price, d.high_price, d.low_price, d.close_price, d.volume, d.last_polled_at, d.last_seq,
           f.first_open, f.l_high, f.l_low, f.l_close, f.l_volume, f.l_key
    FROM daily_candles d FULL OUTER JOIN folds f ON d.symbol = f.symbol AND d.trade_date = f.trade_date
), result AS (
    SELECT symbol, trade_date, action,
           CASE WHEN action = 'insert' THEN first_open ELSE open_price END AS open_price,
           CASE WHEN action = 'keep' THEN high_price ELSE l_high END AS high_price,
           CASE WHEN action = 'keep' THEN low_price ELSE l_low END AS low_price,
           CASE WHEN action = 'keep' THEN close_price ELSE l_close END AS close_price,
           CASE WHEN action = 'keep' THEN volume ELSE l_volume END AS volume,
           CASE WHEN action = 'keep' THEN last_polled_at ELSE l_key[1] END AS last_polled_at,
           CASE WHEN action = 'keep' THEN last_seq ELSE l_key[2] END AS last_seq
    FROM merged
)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, last_polled_at, last_seq FROM result
