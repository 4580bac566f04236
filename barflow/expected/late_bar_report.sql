-- Per symbol and day: rows, rows landed over an hour after closing, rows landed early, greatest delay.
WITH d AS (
  SELECT symbol, CAST(open_time AS DATE) AS day, epoch(ingested_at) - epoch(close_time) AS delay FROM kline_bars
)
SELECT symbol, day, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(delay > 3600) AS BIGINT) AS late_rows,
  CAST(count_if(delay < 0) AS BIGINT) AS early_rows, CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY symbol, day
