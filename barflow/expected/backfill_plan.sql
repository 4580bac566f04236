-- Requests of up to 1,000 minutes for every minute between a symbol's first and last bar that no response delivered complete.
WITH bronze AS (
{{ingest_bronze}}
),
received AS (
  SELECT b.symbol, date_trunc('minute', b.open_time) AS minute,
    bool_or(coalesce(CAST(r.fetched_at AS TIMESTAMP) > b.close_time, false)) AS complete
  FROM bronze b JOIN fetch_responses r USING (fetch_id)
  WHERE b.open_time IS NOT NULL
  GROUP BY ALL
),
listed AS (
  SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM received GROUP BY symbol
),
wanted AS (
  SELECT l.symbol, l.minute, r.minute IS NOT NULL AS unfinished,
    l.minute - to_minutes(row_number() OVER (PARTITION BY l.symbol ORDER BY l.minute)) AS stretch
  FROM listed l LEFT JOIN received r USING (symbol, minute)
  WHERE NOT coalesce(r.complete, false)
),
cut AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol, stretch ORDER BY minute) - 1) // 1000 AS part FROM wanted
)
SELECT symbol, min(minute) AS start_time, max(minute) AS end_time, count(*) AS minutes,
  count(*) FILTER (unfinished) AS unfinished_minutes
FROM cut GROUP BY symbol, stretch, part
