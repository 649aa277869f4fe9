SELECT resource, parent_id, CAST(rn - 50 AS INTEGER) AS position, user_id, message_id, emoji FROM (
  SELECT 'members' AS resource, chat_id AS parent_id, user_id, CAST(NULL AS BIGINT) AS message_id, CAST(NULL AS VARCHAR) AS emoji,
    row_number() OVER (PARTITION BY chat_id ORDER BY joined_at DESC, user_id DESC) AS rn FROM bridge_chat_members
  UNION ALL SELECT 'messages', chat_id, NULL, message_id, NULL,
    row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, message_id DESC) FROM fact_messages
  UNION ALL SELECT 'reactions', message_id, user_id, NULL, emoji,
    row_number() OVER (PARTITION BY message_id ORDER BY created_at DESC, user_id DESC, emoji DESC) FROM fact_reactions
) WHERE rn > 50 AND rn <= 100
