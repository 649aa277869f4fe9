SELECT created_hour AS hour, count(*) AS messages FROM fact_messages
WHERE created_day >= DATE '2024-01-27' GROUP BY 1 ORDER BY 1
