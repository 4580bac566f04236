-- Nulls of each numeric column replaced by the symbol's mean (trade counts truncated).
WITH m AS (
  SELECT symbol, avg(open) AS m_open, avg(high) AS m_high, avg(low) AS m_low, avg(close) AS m_close,
    avg(volume) AS m_volume, avg(quote_asset_volume) AS m_qav, avg(number_of_trades) AS m_trades,
    avg(taker_buy_base_volume) AS m_tbb, avg(taker_buy_quote_volume) AS m_tbq
  FROM kline_bars GROUP BY symbol
)
SELECT k.symbol, k.open_time, coalesce(k.open, m.m_open) AS open, coalesce(k.high, m.m_high) AS high,
  coalesce(k.low, m.m_low) AS low, coalesce(k.close, m.m_close) AS close, coalesce(k.volume, m.m_volume) AS volume,
  k.close_time, coalesce(k.quote_asset_volume, m.m_qav) AS quote_asset_volume,
  coalesce(k.number_of_trades, CAST(trunc(m.m_trades) AS BIGINT)) AS number_of_trades,
  coalesce(k.taker_buy_base_volume, m.m_tbb) AS taker_buy_base_volume,
  coalesce(k.taker_buy_quote_volume, m.m_tbq) AS taker_buy_quote_volume, k.ignore, k.fetch_id, k.ingested_at
FROM kline_bars k JOIN m ON k.symbol = m.symbol
