-- Per symbol: minutes between each distinct minute and the minute ten rows later.
WITH m AS (SELECT DISTINCT symbol, open_time FROM kline_bars WHERE open_time IS NOT NULL),
s AS (
  SELECT symbol,
    (epoch(lead(open_time, 10) OVER (PARTITION BY symbol ORDER BY open_time)) - epoch(open_time)) / 60.0 AS span
  FROM m
)
SELECT symbol, CAST(count(span) AS BIGINT) AS labelled, avg(span) AS mean_minutes, max(span) AS max_minutes,
  CAST(count_if(span > 10) AS BIGINT) AS beyond_horizon
FROM s GROUP BY symbol
