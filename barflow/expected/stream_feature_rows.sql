-- Streamed features of those bars whose tenth following counted bar no later landing can change.
WITH seen AS (
  SELECT *,
    max(open_time) OVER (
      PARTITION BY symbol ORDER BY ingested_at
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS max_before
  FROM kline_bars
),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingested_at DESC, fetch_id DESC) AS rn
    FROM seen WHERE max_before IS NULL OR open_time >= max_before - INTERVAL 60 MINUTE
  ) WHERE rn = 1
),
final AS (
  SELECT symbol, max(open_time) - INTERVAL 60 MINUTE AS before
  FROM kline_bars JOIN (SELECT symbol, max(ingested_at) AS last FROM kline_bars GROUP BY symbol) USING (symbol)
  WHERE ingested_at < last GROUP BY symbol
),
tenth AS (
  SELECT symbol, open_time, lead(open_time, 10) OVER (PARTITION BY symbol ORDER BY open_time) AS follower FROM counted
)
SELECT f.* FROM ({{stream_features}}) f
JOIN tenth USING (symbol, open_time) JOIN final USING (symbol)
WHERE follower < before
