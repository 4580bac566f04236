-- All history with its 1-based position by (open_time, id) as the stable id.
SELECT *, CAST(row_number() OVER (ORDER BY open_time, id) AS BIGINT) AS unique_id FROM silver_history
