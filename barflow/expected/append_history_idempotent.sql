-- Silver rows whose (symbol, open_time) history lacks; per key the greatest by volume, close, then the other columns.
WITH means1 AS (
  SELECT symbol,
    avg("open") AS m_open,
    avg("high") AS m_high,
    avg("low") AS m_low,
    avg("close") AS m_close,
    avg("volume") AS m_volume,
    avg("quote_asset_volume") AS m_quote_asset_volume,
    avg("number_of_trades") AS m_number_of_trades,
    avg("taker_buy_base_volume") AS m_taker_buy_base_volume,
    avg("taker_buy_quote_volume") AS m_taker_buy_quote_volume
  FROM kline_bars GROUP BY symbol
),
filled AS (
  SELECT s.symbol, s."open_time", coalesce(s."open", m.m_open) AS "open", coalesce(s."high", m.m_high) AS "high", coalesce(s."low", m.m_low) AS "low", coalesce(s."close", m.m_close) AS "close", coalesce(s."volume", m.m_volume) AS "volume", s."close_time", coalesce(s."quote_asset_volume", m.m_quote_asset_volume) AS "quote_asset_volume", coalesce(s."number_of_trades", CAST(trunc(m.m_number_of_trades) AS BIGINT)) AS "number_of_trades", coalesce(s."taker_buy_base_volume", m.m_taker_buy_base_volume) AS "taker_buy_base_volume", coalesce(s."taker_buy_quote_volume", m.m_taker_buy_quote_volume) AS "taker_buy_quote_volume"
  FROM kline_bars s JOIN means1 m ON s.symbol = m.symbol
),
dedup AS (
  SELECT DISTINCT symbol, "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume" FROM filled
),
feat AS (
  SELECT *,
    lead(close, 10) OVER w AS close_t_plus_10,
    lag(close) OVER w AS prev_close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
    avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
    avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
    taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
  FROM dedup
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time ASC, "open" ASC NULLS FIRST, "high" ASC NULLS FIRST, "low" ASC NULLS FIRST, "close" ASC NULLS FIRST, "volume" ASC NULLS FIRST, "close_time" ASC NULLS FIRST, "quote_asset_volume" ASC NULLS FIRST, "number_of_trades" ASC NULLS FIRST, "taker_buy_base_volume" ASC NULLS FIRST, "taker_buy_quote_volume" ASC NULLS FIRST)
),
means2 AS (
  SELECT symbol,
    avg("open") AS m_open,
    avg("high") AS m_high,
    avg("low") AS m_low,
    avg("close") AS m_close,
    avg("volume") AS m_volume,
    avg("quote_asset_volume") AS m_quote_asset_volume,
    avg("number_of_trades") AS m_number_of_trades,
    avg("taker_buy_base_volume") AS m_taker_buy_base_volume,
    avg("taker_buy_quote_volume") AS m_taker_buy_quote_volume,
    avg("close_t_plus_10") AS m_close_t_plus_10,
    avg("prev_close") AS m_prev_close,
    avg("return") AS m_return,
    avg("MA_5") AS m_ma_5,
    avg("MA_10") AS m_ma_10,
    avg("taker_ratio") AS m_taker_ratio
  FROM feat GROUP BY symbol
),
silver AS (
  SELECT f.symbol, f."open_time", coalesce(f."open", m.m_open) AS "open", coalesce(f."high", m.m_high) AS "high", coalesce(f."low", m.m_low) AS "low", coalesce(f."close", m.m_close) AS "close", coalesce(f."volume", m.m_volume) AS "volume", f."close_time", coalesce(f."quote_asset_volume", m.m_quote_asset_volume) AS "quote_asset_volume", coalesce(f."number_of_trades", CAST(trunc(m.m_number_of_trades) AS BIGINT)) AS "number_of_trades", coalesce(f."taker_buy_base_volume", m.m_taker_buy_base_volume) AS "taker_buy_base_volume", coalesce(f."taker_buy_quote_volume", m.m_taker_buy_quote_volume) AS "taker_buy_quote_volume", coalesce(f."close_t_plus_10", m.m_close_t_plus_10) AS "close_t_plus_10", coalesce(f."prev_close", m.m_prev_close) AS "prev_close", coalesce(f."return", m.m_return) AS "return", coalesce(f."MA_5", m.m_ma_5) AS "MA_5", coalesce(f."MA_10", m.m_ma_10) AS "MA_10", coalesce(f."taker_ratio", m.m_taker_ratio) AS "taker_ratio"
  FROM feat f JOIN means2 m ON f.symbol = m.symbol
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY "volume" DESC NULLS LAST, "close" DESC NULLS LAST, "open" DESC NULLS LAST, "high" DESC NULLS LAST, "low" DESC NULLS LAST, "close_time" DESC NULLS LAST, "quote_asset_volume" DESC NULLS LAST, "number_of_trades" DESC NULLS LAST, "taker_buy_base_volume" DESC NULLS LAST, "taker_buy_quote_volume" DESC NULLS LAST, "close_t_plus_10" DESC NULLS LAST, "prev_close" DESC NULLS LAST, "return" DESC NULLS LAST, "MA_5" DESC NULLS LAST, "MA_10" DESC NULLS LAST, "taker_ratio" DESC NULLS LAST) AS rn FROM silver
)
SELECT "symbol", "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume", "close_t_plus_10", "prev_close", "return", "MA_5", "MA_10", "taker_ratio" FROM ranked r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM silver_history h WHERE h.symbol = r.symbol AND h.open_time = r.open_time
)
