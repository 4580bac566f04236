-- Landed rows whose volume is neither null nor NaN.
SELECT * FROM kline_bars WHERE volume IS NOT NULL AND NOT isnan(volume)
