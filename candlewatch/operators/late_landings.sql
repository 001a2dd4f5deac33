-- Polls landed more than a minute late, and whether a newer poll overtook them (DuckDB), used to check late_landings.
WITH p AS (SELECT DISTINCT seq, symbol, polled_at, landed_at FROM quote_polls)
SELECT a.seq, a.symbol, a.polled_at, a.landed_at, (epoch_us(a.landed_at) - epoch_us(a.polled_at)) / 1e6 AS delay_seconds,
  EXISTS (SELECT 1 FROM p b WHERE b.symbol = a.symbol AND (b.polled_at > a.polled_at OR (b.polled_at = a.polled_at AND b.seq > a.seq))
          AND b.landed_at < a.landed_at) AS overtaken
FROM p a WHERE epoch_us(a.landed_at) - epoch_us(a.polled_at) > 60000000
