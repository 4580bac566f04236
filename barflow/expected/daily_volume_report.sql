-- Total base volume per calendar day over all history.
SELECT CAST(open_time AS DATE) AS day, sum(volume) AS total_volume FROM silver_history GROUP BY 1
