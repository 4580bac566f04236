-- Pearson correlation of every ordered pair of numeric history columns, pairwise complete.
WITH long AS (
  UNPIVOT (
    SELECT id, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
      CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume,
      CAST(quote_asset_volume AS DOUBLE) AS quote_asset_volume, CAST(number_of_trades AS DOUBLE) AS number_of_trades,
      CAST(taker_buy_base_volume AS DOUBLE) AS taker_buy_base_volume,
      CAST(taker_buy_quote_volume AS DOUBLE) AS taker_buy_quote_volume,
      CAST(close_t_plus_10 AS DOUBLE) AS close_t_plus_10, CAST(prev_close AS DOUBLE) AS prev_close,
      CAST("return" AS DOUBLE) AS "return", CAST("MA_5" AS DOUBLE) AS "MA_5", CAST("MA_10" AS DOUBLE) AS "MA_10",
      CAST(taker_ratio AS DOUBLE) AS taker_ratio
    FROM silver_history
  ) ON COLUMNS(* EXCLUDE (id)) INTO NAME col VALUE v
),
clean AS (SELECT id, col, v FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
names AS (SELECT unnest(['open', 'high', 'low', 'close', 'volume', 'quote_asset_volume', 'number_of_trades',
  'taker_buy_base_volume', 'taker_buy_quote_volume', 'close_t_plus_10', 'prev_close', 'return', 'MA_5', 'MA_10',
  'taker_ratio']) AS col),
pairs AS (SELECT a.col AS col_a, b.col AS col_b FROM names a, names b),
stats AS (
  SELECT a.col AS col_a, b.col AS col_b, count(*) AS n, var_pop(a.v) AS va, var_pop(b.v) AS vb, corr(b.v, a.v) AS r
  FROM clean a JOIN clean b ON a.id = b.id GROUP BY 1, 2
)
SELECT p.col_a, p.col_b,
  CASE WHEN s.n >= 2 AND s.va > 0 AND s.vb > 0 THEN (CASE WHEN p.col_a = p.col_b THEN 1.0 ELSE s.r END) END AS corr
FROM pairs p LEFT JOIN stats s ON p.col_a = s.col_a AND p.col_b = s.col_b
