-- The time split without each symbol's ten latest training rows.
WITH usable AS (
  SELECT *, [CAST("MA_5" AS DOUBLE), CAST("high" AS DOUBLE), CAST("low" AS DOUBLE), CAST("open" AS DOUBLE), CAST("close" AS DOUBLE), CAST("MA_10" AS DOUBLE), CAST("prev_close" AS DOUBLE), CAST("return" AS DOUBLE)] AS features, close_t_plus_10 AS label FROM silver_history
  WHERE "MA_5" IS NOT NULL AND NOT isnan("MA_5") AND "high" IS NOT NULL AND NOT isnan("high") AND "low" IS NOT NULL AND NOT isnan("low") AND "open" IS NOT NULL AND NOT isnan("open") AND "close" IS NOT NULL AND NOT isnan("close") AND "MA_10" IS NOT NULL AND NOT isnan("MA_10") AND "prev_close" IS NOT NULL AND NOT isnan("prev_close") AND "return" IS NOT NULL AND NOT isnan("return") AND close_t_plus_10 IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY open_time, id) AS time_index, count(*) OVER () AS n FROM usable
),
cut AS (SELECT min(open_time) AS cut FROM numbered WHERE time_index = (n * 4) // 5),
split AS (
  SELECT numbered.*, CASE WHEN open_time < (SELECT cut FROM cut) THEN 'train' ELSE 'test' END AS split FROM numbered
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, split ORDER BY open_time DESC, id DESC) AS back_rank FROM split
)
SELECT id, symbol, open_time, split FROM ranked WHERE split = 'test' OR back_rank > 10
