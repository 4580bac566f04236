-- Mean close and row count per symbol and hour of day.
SELECT symbol, CAST(hour(open_time) AS INTEGER) AS hour, avg(close) AS avg_close, CAST(count(*) AS BIGINT) AS bars
FROM silver_history GROUP BY 1, 2
