SELECT CASE WHEN count(*) = 0 THEN NULL
    ELSE CAST((200 * CAST(sum(message_length) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
    AS avg_length,
  min(message_length) AS min_length, max(message_length) AS max_length
FROM fact_messages
