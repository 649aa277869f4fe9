SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_users FROM dim_users
WHERE created_at >= TIMESTAMP '2023-02-03 00:00:00' GROUP BY 1 ORDER BY 1
