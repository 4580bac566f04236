-- Sizes, ratio, lost rows, time bounds, gap and status of the time split.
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
a AS (
  SELECT
    (SELECT count(*) FROM silver_history) AS loaded_rows,
    (SELECT count(*) FROM usable) AS usable_rows,
    ((SELECT count(*) FROM usable) * 4) // 5 AS k,
    (SELECT cut FROM cut) AS cut_time,
    (SELECT count(*) FROM split WHERE split = 'train') AS train_rows,
    (SELECT count(*) FROM split WHERE split = 'test') AS test_rows,
    (SELECT max(open_time) FROM split WHERE split = 'train') AS train_max_time,
    (SELECT min(open_time) FROM split WHERE split = 'test') AS test_min_time
)
SELECT CAST(loaded_rows AS BIGINT) AS loaded_rows, CAST(usable_rows AS BIGINT) AS usable_rows, CAST(k AS BIGINT) AS k,
  cut_time, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows,
  CAST(train_rows AS DOUBLE) / nullif(usable_rows, 0) AS actual_ratio,
  CAST(usable_rows - train_rows - test_rows AS BIGINT) AS lost_rows, train_max_time, test_min_time,
  CAST(epoch(test_min_time) - epoch(train_max_time) AS DOUBLE) AS gap_seconds,
  CASE
    WHEN loaded_rows = 0 THEN 'empty'
    WHEN usable_rows < 120 THEN 'too_few_rows'
    WHEN train_rows < 100 THEN 'train_too_small'
    WHEN test_rows < 20 THEN 'test_too_small'
    WHEN train_max_time >= test_min_time THEN 'overlap'
    WHEN loaded_rows < 500 THEN 'small_history'
    ELSE 'ok'
  END AS status
FROM a
