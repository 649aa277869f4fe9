SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE CAST((200 * CAST(sum(n) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_messages
FROM (SELECT chat_id, count(*) AS n FROM fact_messages GROUP BY chat_id)
