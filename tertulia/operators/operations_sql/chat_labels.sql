SELECT b.user_id AS viewer_id, b.chat_id,
  CASE WHEN c.type = 'dm' THEN coalesce(nullif(
      (SELECT u.display_name FROM dim_users u WHERE u.user_id = (
         SELECT o.user_id FROM bridge_chat_members o WHERE o.chat_id = b.chat_id AND o.user_id <> b.user_id
         ORDER BY o.joined_at DESC, o.user_id DESC LIMIT 1)), ''), 'unknown user')
    ELSE coalesce(nullif(c.title, ''), 'untitled group') END AS label
FROM bridge_chat_members b JOIN dim_chats c ON c.chat_id = b.chat_id
