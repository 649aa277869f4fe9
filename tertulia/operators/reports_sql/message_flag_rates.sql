SELECT messages, replies, messages - replies AS non_replies,
  CASE WHEN messages = 0 THEN NULL ELSE CAST((20000 * CAST(replies AS HUGEINT) + messages) // (2 * messages) AS DOUBLE) / 100 END AS reply_pct,
  edited,
  CASE WHEN messages = 0 THEN NULL ELSE CAST((20000 * CAST(edited AS HUGEINT) + messages) // (2 * messages) AS DOUBLE) / 100 END AS edit_pct,
  no_sender,
  CASE WHEN messages = 0 THEN NULL ELSE CAST((20000 * CAST(no_sender AS HUGEINT) + messages) // (2 * messages) AS DOUBLE) / 100 END AS no_sender_pct
FROM (SELECT count(*) AS messages, count(reply_to_id) AS replies, count(edited_at) AS edited,
        count(*) FILTER (WHERE sender_id IS NULL) AS no_sender FROM fact_messages)
