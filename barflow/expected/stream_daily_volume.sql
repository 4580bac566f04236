-- Total volume and row count per symbol and day over every landed row.
SELECT symbol, CAST(open_time AS DATE) AS day, sum(volume) AS total_volume, CAST(count(*) AS BIGINT) AS bars
FROM kline_bars GROUP BY 1, 2
