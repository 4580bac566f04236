-- Features of counted bars: rows not late (over an hour behind what their symbol landed before), the last landed per minute.
WITH seen AS (
  SELECT *,
    max(open_time) OVER (
      PARTITION BY symbol ORDER BY ingested_at
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS max_before
  FROM kline_bars
),
kept AS (
  SELECT * FROM seen WHERE max_before IS NULL OR open_time >= max_before - INTERVAL 60 MINUTE
),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingested_at DESC, fetch_id DESC) AS rn FROM kept
  ) WHERE rn = 1
),
feat AS (
  SELECT symbol, open_time, close,
    lead(close, 10) OVER w AS close_t_plus_10,
    lag(close) OVER w AS prev_close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
    avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
    avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
    taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
  FROM counted
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT * FROM feat WHERE close_t_plus_10 IS NOT NULL
