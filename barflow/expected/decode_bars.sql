-- One typed row per element of every status-200 array-of-arrays body; lenient casts.
WITH resp AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM fetch_responses
),
arrays AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]') END AS els FROM resp
),
shaped AS (
  SELECT *, els IS NOT NULL AND len(list_filter(els, lambda x: json_type(x) <> 'ARRAY')) = 0 AS is_array_of_arrays
  FROM arrays
),
elements AS (
  SELECT fetch_id, symbol, CAST(element_index AS INTEGER) AS element_index, el FROM (
    SELECT fetch_id, symbol, unnest(els) AS el, unnest(range(len(els))) AS element_index
    FROM shaped WHERE status = 200 AND is_array_of_arrays
  )
)
SELECT fetch_id,
  element_index,
  symbol,
  make_timestamp(TRY_CAST(trim(json_extract_string(el, '$[0]')) AS BIGINT) * 1000) AS open_time,
  TRY_CAST(trim(json_extract_string(el, '$[1]')) AS DOUBLE) AS open,
  TRY_CAST(trim(json_extract_string(el, '$[2]')) AS DOUBLE) AS high,
  TRY_CAST(trim(json_extract_string(el, '$[3]')) AS DOUBLE) AS low,
  TRY_CAST(trim(json_extract_string(el, '$[4]')) AS DOUBLE) AS close,
  TRY_CAST(trim(json_extract_string(el, '$[5]')) AS DOUBLE) AS volume,
  make_timestamp(TRY_CAST(trim(json_extract_string(el, '$[6]')) AS BIGINT) * 1000) AS close_time,
  TRY_CAST(trim(json_extract_string(el, '$[7]')) AS DOUBLE) AS quote_asset_volume,
  TRY_CAST(trim(json_extract_string(el, '$[8]')) AS BIGINT) AS number_of_trades,
  TRY_CAST(trim(json_extract_string(el, '$[9]')) AS DOUBLE) AS taker_buy_base_volume,
  TRY_CAST(trim(json_extract_string(el, '$[10]')) AS DOUBLE) AS taker_buy_quote_volume,
  json_extract_string(el, '$[11]') AS ignore
FROM elements
