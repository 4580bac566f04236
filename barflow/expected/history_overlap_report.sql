-- Per symbol: rows, minutes, repeated minutes, extra rows and the volume the repeats add.
WITH m AS (
  SELECT symbol, open_time, count(*) AS n, coalesce(sum(volume), 0) AS all_volume,
    coalesce(arg_max_null(volume, id), 0) AS last_volume
  FROM silver_history GROUP BY symbol, open_time
)
SELECT symbol, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS minutes,
  CAST(count_if(n > 1) AS BIGINT) AS repeated_minutes, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
  sum(all_volume - last_volume) AS excess_volume
FROM m GROUP BY symbol
