-- History in the declared table's names, types and order.
SELECT id, symbol, open_time, open, high, low, close, volume, close_time,
  quote_asset_volume AS quote_volume, TRY_CAST(number_of_trades AS INTEGER) AS count,
  taker_buy_base_volume AS taker_buy_volume, taker_buy_quote_volume, taker_ratio,
  "MA_5" AS ma_5, "MA_10" AS ma_10, prev_close, "return", close_t_plus_10
FROM silver_history
WHERE open_time IS NOT NULL
