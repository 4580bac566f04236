-- Silver features over each symbol's whole series without fills; rows with a known label.
WITH bars AS (
  SELECT DISTINCT symbol, open_time, "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume" FROM kline_bars
),
feat AS (
  SELECT *,
    lead(close, 10) OVER w AS close_t_plus_10,
    lag(close) OVER w AS prev_close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
    avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
    avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
    taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time ASC, "open" ASC NULLS FIRST, "high" ASC NULLS FIRST, "low" ASC NULLS FIRST, "close" ASC NULLS FIRST, "volume" ASC NULLS FIRST, "close_time" ASC NULLS FIRST, "quote_asset_volume" ASC NULLS FIRST, "number_of_trades" ASC NULLS FIRST, "taker_buy_base_volume" ASC NULLS FIRST, "taker_buy_quote_volume" ASC NULLS FIRST)
)
SELECT "symbol", "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume", "close_t_plus_10", "prev_close", "return", "MA_5", "MA_10", "taker_ratio" FROM feat WHERE close_t_plus_10 IS NOT NULL
