-- Feature vector and label of every usable history row.
WITH usable AS (
  SELECT *, [CAST("MA_5" AS DOUBLE), CAST("high" AS DOUBLE), CAST("low" AS DOUBLE), CAST("open" AS DOUBLE), CAST("close" AS DOUBLE), CAST("MA_10" AS DOUBLE), CAST("prev_close" AS DOUBLE), CAST("return" AS DOUBLE)] AS features, close_t_plus_10 AS label FROM silver_history
  WHERE "MA_5" IS NOT NULL AND NOT isnan("MA_5") AND "high" IS NOT NULL AND NOT isnan("high") AND "low" IS NOT NULL AND NOT isnan("low") AND "open" IS NOT NULL AND NOT isnan("open") AND "close" IS NOT NULL AND NOT isnan("close") AND "MA_10" IS NOT NULL AND NOT isnan("MA_10") AND "prev_close" IS NOT NULL AND NOT isnan("prev_close") AND "return" IS NOT NULL AND NOT isnan("return") AND close_t_plus_10 IS NOT NULL
)
SELECT id, symbol, open_time, features, label FROM usable
