SELECT
  (SELECT count(*) FROM dim_chats c WHERE NOT EXISTS (SELECT 1 FROM fact_messages m WHERE m.chat_id = c.chat_id)) AS empty_chats,
  (SELECT count(*) FROM dim_users u WHERE NOT EXISTS (SELECT 1 FROM fact_messages m WHERE m.sender_id = u.user_id)
     AND NOT EXISTS (SELECT 1 FROM fact_reactions r WHERE r.user_id = u.user_id)) AS inactive_users,
  (SELECT count(*) FROM fact_messages m WHERE NOT EXISTS (SELECT 1 FROM dim_chats c WHERE c.chat_id = m.chat_id)) AS orphan_chat,
  (SELECT count(*) FROM fact_messages m WHERE m.sender_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = m.sender_id)) AS orphan_sender,
  (SELECT count(*) FROM fact_reactions r WHERE NOT EXISTS (SELECT 1 FROM fact_messages m WHERE m.message_id = r.message_id)) AS orphan_reaction
