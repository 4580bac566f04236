-- Minutes with more than one version of a symbol's bar (ten value columns).
WITH v AS (
  SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
    taker_buy_base_volume, taker_buy_quote_volume, max(ingested_at) AS last_at
  FROM kline_bars GROUP BY ALL
)
SELECT symbol, open_time, CAST(count(*) AS BIGINT) AS versions, min(close) AS min_close, max(close) AS max_close,
  max(last_at) AS last_ingested_at
FROM v GROUP BY symbol, open_time HAVING count(*) >= 2
