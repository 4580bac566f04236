-- Served feature values against the mean, deviation and range of the training rows.
WITH split AS (
{{split_by_time}}
),
train AS (
  SELECT u.feature, u.value FROM split JOIN silver_history h USING (id), LATERAL (VALUES
    ('MA_5', h."MA_5"), ('high', h.high), ('low', h.low), ('open', h.open), ('close', h.close),
    ('MA_10', h."MA_10"), ('prev_close', h.prev_close), ('return', h."return")) u(feature, value)
  WHERE split.split = 'train'
),
learned AS (
  SELECT feature, avg(value) AS train_mean, stddev_samp(value) AS train_stddev, min(value) AS low, max(value) AS high
  FROM train GROUP BY feature
),
served AS (
  SELECT u.feature, u.value FROM prediction_log l, LATERAL (VALUES
    ('MA_5', l."MA_5"), ('high', l.high), ('low', l.low), ('open', l.open), ('close', l.close),
    ('MA_10', l."MA_10"), ('prev_close', l.prev_close), ('return', l.return_val)) u(feature, value)
)
SELECT feature, any_value(train_mean) AS train_mean, any_value(train_stddev) AS train_stddev, avg(s.value) AS served_mean,
  (avg(s.value) - any_value(train_mean)) / nullif(any_value(train_stddev), 0) AS shift,
  count(*) FILTER (s.value < learned.low OR s.value > learned.high) AS outside_rows,
  count(*) FILTER (s.value < learned.low OR s.value > learned.high) / count(*) AS outside_share
FROM learned JOIN served s USING (feature) GROUP BY feature
