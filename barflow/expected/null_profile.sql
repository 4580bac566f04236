-- Null cells per landed column with their share of all rows (NaN is not null).
WITH t AS (SELECT count(*) AS n FROM kline_bars),
c AS (
  UNPIVOT (
    SELECT
      count_if(symbol IS NULL) AS symbol, count_if(open_time IS NULL) AS open_time, count_if(open IS NULL) AS open,
      count_if(high IS NULL) AS high, count_if(low IS NULL) AS low, count_if(close IS NULL) AS close,
      count_if(volume IS NULL) AS volume, count_if(close_time IS NULL) AS close_time,
      count_if(quote_asset_volume IS NULL) AS quote_asset_volume, count_if(number_of_trades IS NULL) AS number_of_trades,
      count_if(taker_buy_base_volume IS NULL) AS taker_buy_base_volume,
      count_if(taker_buy_quote_volume IS NULL) AS taker_buy_quote_volume, count_if(ignore IS NULL) AS ignore,
      count_if(fetch_id IS NULL) AS fetch_id, count_if(ingested_at IS NULL) AS ingested_at
    FROM kline_bars
  ) ON COLUMNS(*) INTO NAME "column" VALUE null_count
)
SELECT "column", CAST(null_count AS BIGINT) AS null_count, 100.0 * null_count / nullif(t.n, 0) AS null_pct FROM c, t
