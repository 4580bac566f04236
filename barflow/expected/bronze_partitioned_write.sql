-- Every landed row unchanged, plus its calendar day.
SELECT *, CAST(open_time AS DATE) AS day FROM kline_bars
