-- Hourly candles from the last landed version of each minute.
WITH counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingested_at DESC, fetch_id DESC) AS rn FROM kline_bars
  ) WHERE rn = 1
)
SELECT symbol, date_trunc('hour', open_time) AS open_time,
  first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY open_time) AS close,
  sum(volume) AS volume, date_trunc('hour', open_time) + INTERVAL 3599999 MILLISECOND AS close_time,
  sum(quote_asset_volume) AS quote_asset_volume, CAST(sum(number_of_trades) AS BIGINT) AS number_of_trades,
  sum(taker_buy_base_volume) AS taker_buy_base_volume, sum(taker_buy_quote_volume) AS taker_buy_quote_volume, count(*) AS minutes
FROM counted GROUP BY symbol, date_trunc('hour', open_time)
