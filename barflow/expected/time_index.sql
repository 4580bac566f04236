-- 1-based position of every history row by open_time, then id.
SELECT id, open_time, CAST(row_number() OVER (ORDER BY open_time, id) AS BIGINT) AS time_index FROM silver_history
