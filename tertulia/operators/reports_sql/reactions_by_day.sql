SELECT created_day AS day, count(*) AS reactions, count(DISTINCT message_id) AS messages,
  count(DISTINCT user_id) AS users
FROM fact_reactions WHERE created_day >= DATE '2024-01-04' GROUP BY 1 ORDER BY 1
