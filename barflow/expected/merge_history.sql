-- Landed bars merged into the history: the last version of each minute, and features over the merged series.
WITH stored AS (
  SELECT * FROM silver_history
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY id DESC) = 1
),
landed AS (
  SELECT * FROM kline_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingested_at DESC, fetch_id DESC) = 1
),
new_minutes AS (
  SELECT l.symbol, l.open_time, (SELECT max(id) FROM stored) + row_number() OVER (ORDER BY l.open_time, l.symbol) AS id
  FROM landed l ANTI JOIN stored s ON l.symbol = s.symbol AND l.open_time = s.open_time
),
merged AS (
  SELECT coalesce(s.id, n.id) AS id, l.symbol, l.open_time, l.open, l.high, l.low, l.close, l.volume, l.close_time,
    l.quote_asset_volume, l.number_of_trades, l.taker_buy_base_volume, l.taker_buy_quote_volume
  FROM landed l LEFT JOIN stored s USING (symbol, open_time) LEFT JOIN new_minutes n USING (symbol, open_time)
  UNION ALL
  SELECT s.id, s.symbol, s.open_time, s.open, s.high, s.low, s.close, s.volume, s.close_time,
    s.quote_asset_volume, s.number_of_trades, s.taker_buy_base_volume, s.taker_buy_quote_volume
  FROM stored s ANTI JOIN landed l ON l.symbol = s.symbol AND l.open_time = s.open_time
)
SELECT *,
  lead(close, 10) OVER w AS close_t_plus_10,
  lag(close) OVER w AS prev_close,
  (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
  avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
  avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
  taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
FROM merged
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
