-- Logged predictions per registered user.
SELECT u.id, u.username, CAST(count(*) AS BIGINT) AS predictions, min(p.timestamp) AS first_at,
  max(p.timestamp) AS last_at, avg(p.predicted_price) AS avg_predicted_price
FROM prediction_log p JOIN app_users u ON p.user_id = u.id
GROUP BY u.id, u.username
