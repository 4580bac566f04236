-- Each accepted fetch alone through the scheduled Silver rules, with its fetch id.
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
),
accepted AS (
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
  WHERE json_type(el) = 'ARRAY' AND
    json_array_length(el) = 12 AND
    (json_type(el, '$[0]') IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(el, '$[0]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[0]'), '^\s*[+-]?\d+\s*$'))) AND
    (json_type(el, '$[6]') IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(el, '$[6]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[6]'), '^\s*[+-]?\d+\s*$'))) AND
    (json_type(el, '$[8]') IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(el, '$[8]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[8]'), '^\s*[+-]?\d+\s*$'))) AND
    (json_type(el, '$[1]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[1]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[1]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[2]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[2]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[2]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[3]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[3]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[3]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[4]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[4]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[4]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[5]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[5]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[5]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[7]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[7]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[7]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[9]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[9]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[9]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) AND
    (json_type(el, '$[10]') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(el, '$[10]') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$[10]'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$')))
),
means1 AS (
  SELECT fetch_id,
    avg("open") AS m_open,
    avg("high") AS m_high,
    avg("low") AS m_low,
    avg("close") AS m_close,
    avg("volume") AS m_volume,
    avg("quote_asset_volume") AS m_quote_asset_volume,
    avg("number_of_trades") AS m_number_of_trades,
    avg("taker_buy_base_volume") AS m_taker_buy_base_volume,
    avg("taker_buy_quote_volume") AS m_taker_buy_quote_volume
  FROM accepted GROUP BY fetch_id
),
filled AS (
  SELECT s.fetch_id, s."open_time", coalesce(s."open", m.m_open) AS "open", coalesce(s."high", m.m_high) AS "high", coalesce(s."low", m.m_low) AS "low", coalesce(s."close", m.m_close) AS "close", coalesce(s."volume", m.m_volume) AS "volume", s."close_time", coalesce(s."quote_asset_volume", m.m_quote_asset_volume) AS "quote_asset_volume", coalesce(s."number_of_trades", CAST(trunc(m.m_number_of_trades) AS BIGINT)) AS "number_of_trades", coalesce(s."taker_buy_base_volume", m.m_taker_buy_base_volume) AS "taker_buy_base_volume", coalesce(s."taker_buy_quote_volume", m.m_taker_buy_quote_volume) AS "taker_buy_quote_volume"
  FROM accepted s JOIN means1 m ON s.fetch_id = m.fetch_id
),
dedup AS (
  SELECT DISTINCT fetch_id, "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume" FROM filled
),
feat AS (
  SELECT *,
    lead(close, 10) OVER w AS close_t_plus_10,
    lag(close) OVER w AS prev_close,
    (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS "return",
    avg(close) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "MA_5",
    avg(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "MA_10",
    taker_buy_base_volume / nullif(volume, 0) AS taker_ratio
  FROM dedup
  WINDOW w AS (PARTITION BY fetch_id ORDER BY open_time ASC, "open" ASC NULLS FIRST, "high" ASC NULLS FIRST, "low" ASC NULLS FIRST, "close" ASC NULLS FIRST, "volume" ASC NULLS FIRST, "close_time" ASC NULLS FIRST, "quote_asset_volume" ASC NULLS FIRST, "number_of_trades" ASC NULLS FIRST, "taker_buy_base_volume" ASC NULLS FIRST, "taker_buy_quote_volume" ASC NULLS FIRST)
),
means2 AS (
  SELECT fetch_id,
    avg("open") AS m_open,
    avg("high") AS m_high,
    avg("low") AS m_low,
    avg("close") AS m_close,
    avg("volume") AS m_volume,
    avg("quote_asset_volume") AS m_quote_asset_volume,
    avg("number_of_trades") AS m_number_of_trades,
    avg("taker_buy_base_volume") AS m_taker_buy_base_volume,
    avg("taker_buy_quote_volume") AS m_taker_buy_quote_volume,
    avg("close_t_plus_10") AS m_close_t_plus_10,
    avg("prev_close") AS m_prev_close,
    avg("return") AS m_return,
    avg("MA_5") AS m_ma_5,
    avg("MA_10") AS m_ma_10,
    avg("taker_ratio") AS m_taker_ratio
  FROM feat GROUP BY fetch_id
),
silver AS (
  SELECT f.fetch_id, f."open_time", coalesce(f."open", m.m_open) AS "open", coalesce(f."high", m.m_high) AS "high", coalesce(f."low", m.m_low) AS "low", coalesce(f."close", m.m_close) AS "close", coalesce(f."volume", m.m_volume) AS "volume", f."close_time", coalesce(f."quote_asset_volume", m.m_quote_asset_volume) AS "quote_asset_volume", coalesce(f."number_of_trades", CAST(trunc(m.m_number_of_trades) AS BIGINT)) AS "number_of_trades", coalesce(f."taker_buy_base_volume", m.m_taker_buy_base_volume) AS "taker_buy_base_volume", coalesce(f."taker_buy_quote_volume", m.m_taker_buy_quote_volume) AS "taker_buy_quote_volume", coalesce(f."close_t_plus_10", m.m_close_t_plus_10) AS "close_t_plus_10", coalesce(f."prev_close", m.m_prev_close) AS "prev_close", coalesce(f."return", m.m_return) AS "return", coalesce(f."MA_5", m.m_ma_5) AS "MA_5", coalesce(f."MA_10", m.m_ma_10) AS "MA_10", coalesce(f."taker_ratio", m.m_taker_ratio) AS "taker_ratio"
  FROM feat f JOIN means2 m ON f.fetch_id = m.fetch_id
)
SELECT f.fetch_id, a.symbol, f."open_time", f."open", f."high", f."low", f."close", f."volume", f."close_time", f."quote_asset_volume", f."number_of_trades", f."taker_buy_base_volume", f."taker_buy_quote_volume", f."close_t_plus_10", f."prev_close", f."return", f."MA_5", f."MA_10", f."taker_ratio"
FROM silver f JOIN (SELECT DISTINCT fetch_id, symbol FROM accepted) a ON a.fetch_id = f.fetch_id
