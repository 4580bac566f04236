-- Outcome of each signup request in (requested_at, request_id) order; new ids above every existing id.
WITH req AS (
  SELECT *, username IS NOT NULL AND length(username) <= 50 AS ok FROM signup_requests
),
known AS (
  SELECT r.request_id, r.username, 'exists' AS outcome, u.id AS user_id
  FROM req r JOIN app_users u ON r.username = u.username WHERE r.ok
),
fresh AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.username ORDER BY r.requested_at, r.request_id) AS nth
  FROM req r WHERE r.ok AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.username = r.username)
),
creators AS (
  SELECT username, request_id AS creator,
    (SELECT coalesce(max(id), 0) FROM app_users) + row_number() OVER (ORDER BY requested_at, request_id) AS new_id
  FROM fresh WHERE nth = 1
)
SELECT request_id, username, 'invalid' AS outcome, CAST(NULL AS BIGINT) AS user_id FROM req WHERE NOT ok
UNION ALL
SELECT request_id, username, outcome, user_id FROM known
UNION ALL
SELECT f.request_id, f.username, CASE WHEN f.request_id = c.creator THEN 'created' ELSE 'exists' END AS outcome,
  CAST(c.new_id AS BIGINT) AS user_id
FROM fresh f JOIN creators c ON f.username = c.username
