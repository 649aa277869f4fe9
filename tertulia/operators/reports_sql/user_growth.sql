SELECT day, new_users, CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT) AS cumulative FROM (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS new_users FROM dim_users
  WHERE CAST(created_at AS DATE) >= DATE '2023-11-05' GROUP BY 1) ORDER BY day
