-- Close ten bars later within the symbol.
WITH bars AS (
  SELECT DISTINCT symbol, open_time, "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume" FROM kline_bars
)
SELECT symbol, open_time, close, lead(close, 10) OVER (PARTITION BY symbol ORDER BY open_time ASC, close ASC NULLS FIRST, "open" ASC NULLS FIRST, "high" ASC NULLS FIRST, "low" ASC NULLS FIRST, "volume" ASC NULLS FIRST, "close_time" ASC NULLS FIRST, "quote_asset_volume" ASC NULLS FIRST, "number_of_trades" ASC NULLS FIRST, "taker_buy_base_volume" ASC NULLS FIRST, "taker_buy_quote_volume" ASC NULLS FIRST) AS close_t_plus_10 FROM bars
