WITH cl AS (
  SELECT message_id, user_id, emoji, count(*) AS clicks FROM reaction_changes
  WHERE message_id IN (SELECT message_id FROM fact_messages) GROUP BY 1, 2, 3
),
p AS (SELECT DISTINCT message_id, user_id, emoji FROM fact_reactions)
SELECT cl.message_id, cl.user_id, cl.emoji, cl.clicks, ((p.message_id IS NOT NULL) <> (cl.clicks % 2 = 1)) AS present
FROM cl LEFT JOIN p ON p.message_id = cl.message_id AND p.user_id = cl.user_id AND p.emoji = cl.emoji
