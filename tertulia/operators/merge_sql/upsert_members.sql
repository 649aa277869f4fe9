SELECT chat_id, user_id, role, joined_at FROM (
  SELECT *, row_number() OVER (PARTITION BY chat_id, user_id ORDER BY seq DESC) AS rn FROM mb_clean) WHERE rn = 1
