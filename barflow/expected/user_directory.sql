-- Every user with the total number of users.
SELECT id, username, CAST(count(*) OVER () AS BIGINT) AS total_users FROM app_users
