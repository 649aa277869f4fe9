SELECT message_id, emoji, count(*) AS n, bool_or(user_id = 2) AS mine FROM fact_reactions GROUP BY 1, 2
