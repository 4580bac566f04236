-- History from all landed responses: the last received version of each minute, features over the whole series, known labels.
WITH bronze AS (
{{ingest_bronze}}
),
counted AS (
  SELECT * FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.symbol, b.open_time ORDER BY r.fetched_at DESC, b.fetch_id DESC, b.element_index DESC) AS rn
    FROM bronze b JOIN fetch_responses r USING (fetch_id) WHERE b.open_time IS NOT NULL
  ) WHERE rn = 1
),
feat AS (
  SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
    taker_buy_base_volume, taker_buy_quote_volume,
    lead(close, 10) OVER w AS close_t_plus_10,
    lag(close) OVER w AS prev_close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
    avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
    avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
    taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
  FROM counted
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT * FROM feat WHERE close_t_plus_10 IS NOT NULL
