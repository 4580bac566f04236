-- Rows, rows distinct over all columns, and the difference.
WITH d AS (SELECT DISTINCT * FROM kline_bars)
SELECT CAST((SELECT count(*) FROM kline_bars) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM kline_bars) - (SELECT count(*) FROM d) AS BIGINT) AS duplicates
