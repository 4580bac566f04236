-- Mean close by hour of day over all history.
SELECT CAST(hour(open_time) AS INTEGER) AS hour, avg(close) AS avg_close FROM silver_history GROUP BY 1
