-- One row per landed (symbol, open_time, fetch_id); copies of a landed row are equal in every column.
SELECT DISTINCT * FROM kline_bars
