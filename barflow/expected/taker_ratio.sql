-- Taker share of each landed bar's base volume; NULL at zero volume.
SELECT symbol, open_time, fetch_id, taker_buy_base_volume / nullif(volume, 0) AS taker_ratio FROM kline_bars
