SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS messages FROM fact_messages GROUP BY 1 ORDER BY 1
