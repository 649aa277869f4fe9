SELECT l.message_id, f.chat_id, f.sender_id, l.body, l.message_length, l.created_at, l.edited_at, l.reply_to_id,
  l.created_day, l.created_hour
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq DESC) AS rn FROM msg_clean) l
JOIN (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn FROM msg_clean) f
  ON f.message_id = l.message_id AND f.rn = 1
WHERE l.rn = 1
