-- Requests per outcome: scored, or the reason they were refused.
WITH parsed AS (
  SELECT request_id, user_id, received_at, j,
    CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys
  FROM (
    SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM prediction_requests
  )
),
checked AS (
  SELECT request_id, user_id, received_at, keys,
    CASE WHEN NOT list_contains(keys, 'MA_5') THEN 'missing_field' WHEN json_type(j, '$."MA_5"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."MA_5"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."MA_5"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."MA_5"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."MA_5"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."MA_5"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."MA_5"')) AS DOUBLE)) THEN 'not_finite' END AS r0,
    CASE WHEN NOT list_contains(keys, 'high') THEN 'missing_field' WHEN json_type(j, '$."high"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."high"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."high"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."high"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."high"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."high"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."high"')) AS DOUBLE)) THEN 'not_finite' END AS r1,
    CASE WHEN NOT list_contains(keys, 'low') THEN 'missing_field' WHEN json_type(j, '$."low"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."low"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."low"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."low"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."low"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."low"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."low"')) AS DOUBLE)) THEN 'not_finite' END AS r2,
    CASE WHEN NOT list_contains(keys, 'open') THEN 'missing_field' WHEN json_type(j, '$."open"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."open"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."open"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."open"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."open"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."open"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."open"')) AS DOUBLE)) THEN 'not_finite' END AS r3,
    CASE WHEN NOT list_contains(keys, 'close') THEN 'missing_field' WHEN json_type(j, '$."close"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."close"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."close"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."close"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."close"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."close"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."close"')) AS DOUBLE)) THEN 'not_finite' END AS r4,
    CASE WHEN NOT list_contains(keys, 'MA_10') THEN 'missing_field' WHEN json_type(j, '$."MA_10"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."MA_10"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."MA_10"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."MA_10"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."MA_10"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."MA_10"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."MA_10"')) AS DOUBLE)) THEN 'not_finite' END AS r5,
    CASE WHEN NOT list_contains(keys, 'prev_close') THEN 'missing_field' WHEN json_type(j, '$."prev_close"') = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, '$."prev_close"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, '$."prev_close"') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$."prev_close"'), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, '$."prev_close"')) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, '$."prev_close"')) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, '$."prev_close"')) AS DOUBLE)) THEN 'not_finite' END AS r6,
    CASE WHEN NOT (list_contains(keys, 'return') OR list_contains(keys, 'return_val')) THEN 'missing_field' WHEN json_type(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END)) = 'NULL' THEN 'null_field' WHEN NOT (json_type(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (json_type(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END)) = 'VARCHAR' AND regexp_full_match(json_extract_string(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END)), '^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$'))) OR TRY_CAST(trim(json_extract_string(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END))) AS DOUBLE) IS NULL THEN 'not_a_number' WHEN isnan(TRY_CAST(trim(json_extract_string(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END))) AS DOUBLE)) OR isinf(TRY_CAST(trim(json_extract_string(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END))) AS DOUBLE)) THEN 'not_finite' END AS r7,
    TRY_CAST(trim(json_extract_string(j, '$."MA_5"')) AS DOUBLE) AS v0,
    TRY_CAST(trim(json_extract_string(j, '$."high"')) AS DOUBLE) AS v1,
    TRY_CAST(trim(json_extract_string(j, '$."low"')) AS DOUBLE) AS v2,
    TRY_CAST(trim(json_extract_string(j, '$."open"')) AS DOUBLE) AS v3,
    TRY_CAST(trim(json_extract_string(j, '$."close"')) AS DOUBLE) AS v4,
    TRY_CAST(trim(json_extract_string(j, '$."MA_10"')) AS DOUBLE) AS v5,
    TRY_CAST(trim(json_extract_string(j, '$."prev_close"')) AS DOUBLE) AS v6,
    TRY_CAST(trim(json_extract_string(j, (CASE WHEN list_contains(keys, 'return') THEN '$."return"' ELSE '$."return_val"' END))) AS DOUBLE) AS v7
  FROM parsed
),
validated AS (
  SELECT *, CASE WHEN keys IS NULL THEN 'malformed_body' WHEN r0 IS NOT NULL THEN r0 WHEN r1 IS NOT NULL THEN r1 WHEN r2 IS NOT NULL THEN r2 WHEN r3 IS NOT NULL THEN r3 WHEN r4 IS NOT NULL THEN r4 WHEN r5 IS NOT NULL THEN r5 WHEN r6 IS NOT NULL THEN r6 WHEN r7 IS NOT NULL THEN r7 END AS reason FROM checked
),
outcomes AS (
  SELECT CASE
      WHEN reason IS NOT NULL THEN reason
      WHEN v.user_id IS NULL THEN 'no_user'
      WHEN NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = v.user_id) THEN 'unknown_user'
      ELSE 'scored'
    END AS outcome
  FROM validated v
)
SELECT outcome, CAST(count(*) AS BIGINT) AS requests FROM outcomes GROUP BY outcome
