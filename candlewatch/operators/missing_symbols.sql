-- Watched symbols without stored candles (DuckDB), used to check missing_symbols.
WITH entries AS (
    SELECT list_id, upper(regexp_replace(e, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS symbol
    FROM watchlists, unnest(string_split(raw_symbols, ',')) AS t(e)
    WHERE raw_symbols IS NOT NULL
), watched AS (
    SELECT symbol, count(DISTINCT list_id) AS lists FROM entries WHERE symbol <> '' GROUP BY symbol
)
SELECT symbol, 'KRW-' || symbol AS market FROM watched WHERE symbol NOT IN (SELECT symbol FROM daily_candles)
