-- Total base volume and row count per symbol and day.
SELECT symbol, CAST(open_time AS DATE) AS day, sum(volume) AS total_volume, CAST(count(*) AS BIGINT) AS bars
FROM silver_history GROUP BY 1, 2
