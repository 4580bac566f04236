-- Usable rows with position, time split, raw and standardised features, and label.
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
train_stats AS (
  SELECT
    avg(features[1]) AS m0, stddev_samp(features[1]) AS s0,
    avg(features[2]) AS m1, stddev_samp(features[2]) AS s1,
    avg(features[3]) AS m2, stddev_samp(features[3]) AS s2,
    avg(features[4]) AS m3, stddev_samp(features[4]) AS s3,
    avg(features[5]) AS m4, stddev_samp(features[5]) AS s4,
    avg(features[6]) AS m5, stddev_samp(features[6]) AS s5,
    avg(features[7]) AS m6, stddev_samp(features[7]) AS s6,
    avg(features[8]) AS m7, stddev_samp(features[8]) AS s7
  FROM split WHERE split = 'train'
),
scaled AS (
  SELECT split.*, [CASE WHEN s0 > 0 THEN (features[1] - m0) / s0 ELSE 0.0 END, CASE WHEN s1 > 0 THEN (features[2] - m1) / s1 ELSE 0.0 END, CASE WHEN s2 > 0 THEN (features[3] - m2) / s2 ELSE 0.0 END, CASE WHEN s3 > 0 THEN (features[4] - m3) / s3 ELSE 0.0 END, CASE WHEN s4 > 0 THEN (features[5] - m4) / s4 ELSE 0.0 END, CASE WHEN s5 > 0 THEN (features[6] - m5) / s5 ELSE 0.0 END, CASE WHEN s6 > 0 THEN (features[7] - m6) / s6 ELSE 0.0 END, CASE WHEN s7 > 0 THEN (features[8] - m7) / s7 ELSE 0.0 END] AS features_scaled FROM split, train_stats
)
SELECT id, symbol, open_time, CAST(time_index AS BIGINT) AS time_index, split, features, features_scaled, label FROM scaled
