-- Nulls of the trade count replaced by the symbol's most frequent value (lowest on ties).
WITH c AS (
  SELECT symbol, number_of_trades AS v, count(*) AS n FROM kline_bars WHERE number_of_trades IS NOT NULL GROUP BY ALL
),
m AS (
  SELECT symbol, v AS mode_v FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY n DESC, v ASC) AS rn FROM c
  ) WHERE rn = 1
)
SELECT k.symbol, k.open_time, k.open, k.high, k.low, k.close, k.volume, k.close_time, k.quote_asset_volume,
  coalesce(k.number_of_trades, m.mode_v) AS number_of_trades, k.taker_buy_base_volume, k.taker_buy_quote_volume,
  k.ignore, k.fetch_id, k.ingested_at
FROM kline_bars k LEFT JOIN m ON k.symbol = m.symbol
