-- Per symbol and day: distinct minutes, gaps ending that day, missing minutes and the longest gap.
WITH m AS (SELECT DISTINCT symbol, open_time FROM kline_bars WHERE open_time IS NOT NULL),
s AS (
  SELECT symbol, open_time,
    (epoch(open_time) - epoch(lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time))) / 60.0 AS step
  FROM m
)
SELECT symbol, CAST(open_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS minutes,
  CAST(count_if(step > 1) AS BIGINT) AS gaps,
  coalesce(sum(CASE WHEN step > 1 THEN step - 1 END), 0.0) AS missing_minutes,
  coalesce(max(CASE WHEN step > 1 THEN step - 1 END), 0.0) AS longest_gap_minutes
FROM s GROUP BY 1, 2
