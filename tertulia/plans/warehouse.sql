-- The warehouse a full load builds, written as plain SQL over the raw tables
-- (users, chats, members, messages, reactions, bookings, booking_events).
-- It is the reference the Spark load is tested against: every cleansing,
-- merge and foreign-key rule is restated here independently.
-- The load time (as_of) is 2024-02-03 12:00:00 UTC.
ws AS (
  -- the characters Python's str.strip() removes
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
time_texts AS (
  SELECT DISTINCT * FROM (
    SELECT 'users' AS tbl, 'created_at' AS col, seq, created_at AS text FROM users
    UNION ALL SELECT 'chats', 'created_at', seq, created_at FROM chats
    UNION ALL SELECT 'members', 'joined_at', seq, joined_at FROM members
    UNION ALL SELECT 'messages', 'created_at', seq, created_at FROM messages
    UNION ALL SELECT 'messages', 'edited_at', seq, edited_at FROM messages
    UNION ALL SELECT 'reactions', 'created_at', seq, created_at FROM reactions
    UNION ALL SELECT 'bookings', 'created_at', seq, created_at FROM bookings
    UNION ALL SELECT 'bookings', 'booking_date', seq, booking_date FROM bookings
    UNION ALL SELECT 'booking_events', 'created_at', seq, created_at FROM booking_events
  )
),
time_shapes AS (
  SELECT *,
    coalesce(regexp_full_match(text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'), false) AS shaped,
    CASE WHEN regexp_matches(coalesce(text, ''), '[+-]\d{2}:\d{2}$')
      THEN (CASE WHEN substr(text, length(text) - 5, 1) = '-' THEN -1 ELSE 1 END)
           * (try_cast(substr(text, length(text) - 4, 2) AS INTEGER) * 60 + try_cast(substr(text, length(text) - 1, 2) AS INTEGER))
      ELSE 0 END AS offset_minutes
  FROM time_texts
),
time_walls AS (
  SELECT *,
    CASE WHEN shaped
          AND try_cast(substr(text, 12, 2) AS INTEGER) <= 23
          AND try_cast(substr(text, 15, 2) AS INTEGER) <= 59
          AND try_cast(substr(text, 18, 2) AS INTEGER) <= 59
      THEN try_cast(substr(text, 1, 10) || ' ' || substr(text, 12, 8) || '.'
                    || rpad(substr(regexp_extract(text, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS TIMESTAMP)
    END AS wall
  FROM time_shapes
),
times AS (
  SELECT tbl, col, seq, text,
    CASE WHEN text IS NULL OR text = '' THEN 'missing' WHEN wall IS NULL THEN 'bad' ELSE 'ok' END AS state,
    wall - to_minutes(offset_minutes) AS instant,
    CAST(wall AS DATE) AS wall_day,
    CAST(hour(wall) AS INTEGER) AS wall_hour
  FROM time_walls
),
u_clean AS (
  SELECT u.seq, u.id AS user_id,
    trim(coalesce(u.handle, ''), (SELECT chars FROM ws)) AS handle,
    trim(coalesce(u.display_name, ''), (SELECT chars FROM ws)) AS display_name,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at
  FROM users u LEFT JOIN times t ON t.tbl = 'users' AND t.col = 'created_at' AND t.seq = u.seq
  WHERE u.id IS NOT NULL AND u.id <> 0
),
dim_users AS (
  SELECT user_id, handle, display_name, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM u_clean) WHERE rn = 1
),
c_clean AS (
  SELECT c.seq, c.id AS chat_id, coalesce(c.type, '') AS type, c.title,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at
  FROM chats c LEFT JOIN times t ON t.tbl = 'chats' AND t.col = 'created_at' AND t.seq = c.seq
  WHERE c.id IS NOT NULL AND c.id <> 0
),
dim_chats AS (
  SELECT chat_id, type, title, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY seq DESC) AS rn FROM c_clean) WHERE rn = 1
),
mb_clean AS (
  SELECT m.seq, m.chat_id, m.user_id,
    CASE WHEN m.role IS NULL OR m.role = '' THEN 'member' ELSE m.role END AS role,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS joined_at
  FROM members m LEFT JOIN times t ON t.tbl = 'members' AND t.col = 'joined_at' AND t.seq = m.seq
  WHERE m.chat_id IS NOT NULL AND m.chat_id <> 0 AND m.user_id IS NOT NULL AND m.user_id <> 0
),
mb_kept AS (SELECT * FROM mb_clean WHERE chat_id IN (SELECT chat_id FROM dim_chats)),
mb_merged AS (
  SELECT chat_id, user_id, role, joined_at FROM (
    SELECT *, row_number() OVER (PARTITION BY chat_id, user_id ORDER BY seq DESC) AS rn FROM mb_kept) WHERE rn = 1
),
bridge_chat_members AS (
  SELECT * FROM mb_merged
  WHERE chat_id IN (SELECT chat_id FROM dim_chats) AND user_id IN (SELECT user_id FROM dim_users)
),
msg_clean AS (
  SELECT m.seq, m.id AS message_id, m.chat_id, m.sender_id, coalesce(m.body, '') AS body,
    CAST(length(coalesce(m.body, '')) AS INTEGER) AS message_length,
    coalesce(tc.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
    te.instant AS edited_at,
    m.reply_to_id,
    coalesce(tc.wall_day, DATE '2024-02-03') AS created_day,
    coalesce(tc.wall_hour, 12) AS created_hour
  FROM messages m
  LEFT JOIN times tc ON tc.tbl = 'messages' AND tc.col = 'created_at' AND tc.seq = m.seq
  LEFT JOIN times te ON te.tbl = 'messages' AND te.col = 'edited_at' AND te.seq = m.seq
  WHERE m.id IS NOT NULL AND m.id <> 0 AND m.chat_id IS NOT NULL AND m.chat_id <> 0
    AND m.created_at IS NOT NULL AND m.created_at <> ''
),
msg_kept AS (SELECT * FROM msg_clean WHERE chat_id IN (SELECT chat_id FROM dim_chats)),
msg_first AS (
  SELECT message_id, chat_id, sender_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq ASC) AS rn FROM msg_kept) WHERE rn = 1
),
msg_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq DESC) AS rn FROM msg_kept) WHERE rn = 1
),
msg_merged AS (
  SELECT l.message_id, f.chat_id, f.sender_id, l.body, l.message_length, l.created_at, l.edited_at,
    l.reply_to_id, l.created_day, l.created_hour
  FROM msg_last l JOIN msg_first f USING (message_id)
),
fact_messages AS (
  SELECT * FROM msg_merged
  WHERE chat_id IN (SELECT chat_id FROM dim_chats)
    AND (sender_id IS NULL OR sender_id IN (SELECT user_id FROM dim_users))
),
r_clean AS (
  SELECT r.seq, r.message_id, fm.chat_id, r.user_id,
    trim(r.emoji, (SELECT chars FROM ws)) AS emoji,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
    coalesce(t.wall_day, DATE '2024-02-03') AS created_day,
    coalesce(t.wall_hour, 12) AS created_hour
  FROM reactions r
  JOIN fact_messages fm ON fm.message_id = r.message_id
  LEFT JOIN times t ON t.tbl = 'reactions' AND t.col = 'created_at' AND t.seq = r.seq
  WHERE r.message_id IS NOT NULL AND r.message_id <> 0 AND r.user_id IS NOT NULL AND r.user_id <> 0
    AND r.emoji IS NOT NULL AND trim(r.emoji, (SELECT chars FROM ws)) <> ''
),
r_first AS (
  SELECT message_id, user_id, emoji, chat_id FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id, user_id, emoji ORDER BY seq ASC) AS rn FROM r_clean)
  WHERE rn = 1
),
r_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id, user_id, emoji ORDER BY seq DESC) AS rn FROM r_clean)
  WHERE rn = 1
),
r_merged AS (
  SELECT l.message_id, l.user_id, l.emoji, f.chat_id, l.created_at, l.created_day, l.created_hour
  FROM r_last l JOIN r_first f USING (message_id, user_id, emoji)
),
fact_reactions AS (
  SELECT * FROM r_merged
  WHERE message_id IN (SELECT message_id FROM fact_messages)
    AND chat_id IN (SELECT chat_id FROM dim_chats)
    AND user_id IN (SELECT user_id FROM dim_users)
),
b_clean AS (
  SELECT b.seq, b.id AS booking_id, b.chat_id, b.user_id, b.message_id, b.booking_type,
    tb.instant AS booking_date, b.status,
    coalesce(tc.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
    coalesce(tc.wall_day, DATE '2024-02-03') AS created_day,
    coalesce(tc.wall_hour, 12) AS created_hour
  FROM bookings b
  LEFT JOIN times tc ON tc.tbl = 'bookings' AND tc.col = 'created_at' AND tc.seq = b.seq
  LEFT JOIN times tb ON tb.tbl = 'bookings' AND tb.col = 'booking_date' AND tb.seq = b.seq
  WHERE b.id IS NOT NULL AND b.id <> 0 AND b.status IS NOT NULL AND b.status <> ''
    AND b.created_at IS NOT NULL AND b.created_at <> ''
),
b_first AS (
  SELECT booking_id, chat_id, user_id, message_id FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq ASC) AS rn FROM b_clean) WHERE rn = 1
),
b_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) AS rn FROM b_clean) WHERE rn = 1
),
b_merged AS (
  SELECT l.booking_id, f.chat_id, f.user_id, f.message_id, l.booking_type, l.booking_date, l.status,
    l.created_at, l.created_day, l.created_hour
  FROM b_last l JOIN b_first f USING (booking_id)
),
fact_bookings AS (
  SELECT * FROM b_merged
  WHERE (chat_id IS NULL OR chat_id IN (SELECT chat_id FROM dim_chats))
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM dim_users))
    AND (message_id IS NULL OR message_id IN (SELECT message_id FROM fact_messages))
),
e_clean AS (
  SELECT e.seq, e.id AS event_id, e.booking_id, e.event_type,
    coalesce(t.instant, TIMESTAMP '2024-02-03 12:00:00') AS created_at,
    coalesce(t.wall_day, DATE '2024-02-03') AS created_day,
    coalesce(t.wall_hour, 12) AS created_hour
  FROM booking_events e
  LEFT JOIN times t ON t.tbl = 'booking_events' AND t.col = 'created_at' AND t.seq = e.seq
  WHERE e.id IS NOT NULL AND e.id <> 0 AND e.booking_id IS NOT NULL AND e.booking_id <> 0
    AND e.event_type IS NOT NULL AND e.event_type <> ''
),
e_merged AS (
  SELECT event_id, booking_id, event_type, created_at, created_day, created_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) AS rn FROM e_clean) WHERE rn = 1
),
fact_booking_events AS (
  SELECT * FROM e_merged WHERE booking_id IN (SELECT booking_id FROM fact_bookings)
)
