-- Per symbol: rows, exact repeats, minutes, revised minutes, null cells, zero-volume rows, time span.
WITH base AS (
  SELECT symbol, CAST(count(*) AS BIGINT) AS rows,
    CAST(sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
      + (volume IS NULL)::INT + (close_time IS NULL)::INT + (quote_asset_volume IS NULL)::INT
      + (number_of_trades IS NULL)::INT + (taker_buy_base_volume IS NULL)::INT
      + (taker_buy_quote_volume IS NULL)::INT) AS BIGINT) AS null_cells,
    CAST(count_if(volume = 0) AS BIGINT) AS zero_volume_rows,
    min(open_time) AS first_open_time, max(open_time) AS last_open_time
  FROM kline_bars GROUP BY symbol
),
d AS (SELECT symbol, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM kline_bars) GROUP BY symbol),
v AS (
  SELECT symbol, open_time, count(*) AS versions FROM (
    SELECT DISTINCT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume,
      number_of_trades, taker_buy_base_volume, taker_buy_quote_volume FROM kline_bars
  ) GROUP BY symbol, open_time
),
m AS (SELECT symbol, CAST(count(*) AS BIGINT) AS minutes, CAST(count_if(versions > 1) AS BIGINT) AS revised_minutes FROM v GROUP BY symbol)
SELECT base.symbol, rows, CAST(rows - distinct_rows AS BIGINT) AS duplicates, minutes, revised_minutes, null_cells,
  zero_volume_rows, first_open_time, last_open_time
FROM base JOIN d USING (symbol) JOIN m USING (symbol)
