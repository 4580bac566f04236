-- One-minute bars per event type: each event is a trade of quantity k at price value.
WITH event_bars AS (
  SELECT
    event_type AS symbol,
    date_trunc('minute', ts) AS open_time,
    first(value ORDER BY ts ASC, value ASC) AS open,
    max(value) AS high,
    min(value) AS low,
    first(value ORDER BY ts DESC, value DESC) AS close,
    CAST(sum(k) AS DOUBLE) AS volume,
    date_trunc('minute', ts) + INTERVAL 59999 MILLISECOND AS close_time,
    CAST(sum(CAST(value AS DECIMAL(20, 8)) * CAST(k AS DECIMAL(17, 0))) AS DOUBLE) AS quote_asset_volume,
    CAST(count(*) AS BIGINT) AS number_of_trades,
    coalesce(CAST(sum(k) FILTER (WHERE user_id % 2 = 0) AS DOUBLE), 0.0) AS taker_buy_base_volume,
    coalesce(CAST(sum(CAST(value AS DECIMAL(20, 8)) * CAST(k AS DECIMAL(17, 0))) FILTER (WHERE user_id % 2 = 0) AS DOUBLE), 0.0)
      AS taker_buy_quote_volume,
    '0' AS ignore
  FROM (
    SELECT *,
      CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
    FROM events
    WHERE ts IS NOT NULL AND value IS NOT NULL AND event_type IS NOT NULL
  ) e
  GROUP BY event_type, date_trunc('minute', ts)
)
SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
  taker_buy_base_volume, taker_buy_quote_volume, ignore
FROM event_bars
