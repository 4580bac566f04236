-- Daily volume per symbol counting each minute once: the row with the greatest id.
WITH kept AS (
  SELECT symbol, open_time, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) AS rn FROM silver_history
  ) WHERE rn = 1
)
SELECT symbol, CAST(open_time AS DATE) AS day, sum(volume) AS total_volume, CAST(count(*) AS BIGINT) AS bars
FROM kept GROUP BY 1, 2
