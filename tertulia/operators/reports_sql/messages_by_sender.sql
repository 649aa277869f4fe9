SELECT sender_id, count(*) AS messages FROM fact_messages GROUP BY sender_id ORDER BY messages DESC, sender_id NULLS FIRST
