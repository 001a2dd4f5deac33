-- Landing counts per distinct response (DuckDB), used to check dedupe_landings.
SELECT 'poll' AS source, seq AS response_id, 0 AS page_no, any_value(symbol) AS symbol, any_value(landed_at) AS landed_at, count(*) AS copies
FROM quote_polls GROUP BY seq
UNION ALL
SELECT 'history', fetch_id, page_no, any_value(symbol), any_value(fetched_at), count(*) FROM history_pages GROUP BY fetch_id, page_no
