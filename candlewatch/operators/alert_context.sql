-- Period extremes of each alert from the table just before it (brute force) (DuckDB), used to check alert_context.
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
    SELECT s.*, d.symbol IS NOT NULL AS stored_exists, d.open_price AS stored_open,
           d.high_price AS stored_high, d.low_price AS stored_low,
           d.last_polled_at AS s_lp, d.last_seq AS s_ls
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
), alerts AS (
    SELECT seq, 'HIGH' AS alert_type, symbol, trade_date, polled_at, close_price AS price, prev_high, prev_low
    FROM states WHERE has_state AND close_price > prev_high
    UNION ALL
    SELECT seq, 'LOW' AS alert_type, symbol, trade_date, polled_at, close_price AS price, prev_high, prev_low
    FROM states WHERE has_state AND close_price < prev_low
),
apolls AS (SELECT DISTINCT seq, symbol, trade_date, polled_at, CAST(polled_at AS DATE) AS as_of FROM alerts),
days AS (
    SELECT symbol, trade_date FROM daily_candles UNION SELECT symbol, trade_date FROM kept
), earlier AS (
    SELECT p.seq AS a_seq, k.symbol, k.trade_date, k.high_price, k.low_price,
           row_number() OVER (PARTITION BY p.seq, k.trade_date ORDER BY k.polled_at DESC, k.seq DESC) AS rn
    FROM apolls p JOIN kept k ON k.symbol = p.symbol
     AND (k.polled_at < p.polled_at OR (k.polled_at = p.polled_at AND k.seq < p.seq))
), latest AS (SELECT * FROM earlier WHERE rn = 1),
before AS (
    SELECT p.seq, p.as_of, d.trade_date,
           coalesce(l.high_price, s.high_price) AS high_price,
           coalesce(l.low_price, s.low_price) AS low_price,
           (l.a_seq IS NOT NULL OR s.symbol IS NOT NULL) AS present
    FROM apolls p JOIN days d ON d.symbol = p.symbol
    LEFT JOIN latest l ON l.a_seq = p.seq AND l.trade_date = d.trade_date
    LEFT JOIN daily_candles s ON s.symbol = d.symbol AND s.trade_date = d.trade_date
), ext AS (
    SELECT seq,
      nullif(max(high_price) FILTER (WHERE trade_date >= as_of - 5), 0) AS h5,
      nullif(max(high_price) FILTER (WHERE trade_date >= as_of - 20), 0) AS h20,
      nullif(max(high_price) FILTER (WHERE trade_date >= as_of - 60), 0) AS h60,
      nullif(max(high_price) FILTER (WHERE trade_date >= as_of - 120), 0) AS h120,
      nullif(min(low_price) FILTER (WHERE trade_date >= as_of - 5), 0) AS l5,
      nullif(min(low_price) FILTER (WHERE trade_date >= as_of - 20), 0) AS l20,
      nullif(min(low_price) FILTER (WHERE trade_date >= as_of - 60), 0) AS l60,
      nullif(min(low_price) FILTER (WHERE trade_date >= as_of - 120), 0) AS l120
    FROM before WHERE present GROUP BY seq
), ctx AS (
    SELECT a.seq, a.alert_type, a.symbol, a.price,
      CASE WHEN a.alert_type = 'HIGH' THEN h5 ELSE l5 END AS extreme_5,
      CASE WHEN a.alert_type = 'HIGH' THEN h20 ELSE l20 END AS extreme_20,
      CASE WHEN a.alert_type = 'HIGH' THEN h60 ELSE l60 END AS extreme_60,
      CASE WHEN a.alert_type = 'HIGH' THEN h120 ELSE l120 END AS extreme_120
    FROM alerts a LEFT JOIN ext USING (seq)
)
SELECT *, (price - extreme_5) / extreme_5 * 100 AS pct_5, (price - extreme_20) / extreme_20 * 100 AS pct_20,
       (price - extreme_60) / extreme_60 * 100 AS pct_60, (price - extreme_120) / extreme_120 * 100 AS pct_120
FROM ctx
