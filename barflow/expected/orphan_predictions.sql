-- Logged predictions whose user is missing or unknown.
SELECT p.id, p.user_id, CASE WHEN p.user_id IS NULL THEN 'no_user' ELSE 'unknown_user' END AS reason
FROM prediction_log p LEFT JOIN app_users u ON p.user_id = u.id
WHERE u.id IS NULL
