SELECT emoji, count(*) AS uses, count(DISTINCT message_id) AS messages, count(DISTINCT user_id) AS users
FROM fact_reactions GROUP BY emoji ORDER BY uses DESC, emoji LIMIT 20
