-- Landed rows distinct over every column.
SELECT DISTINCT * FROM kline_bars
