SELECT created_day AS day, count(*) AS messages FROM fact_messages
WHERE created_day >= DATE '2024-01-04' GROUP BY 1 ORDER BY 1
