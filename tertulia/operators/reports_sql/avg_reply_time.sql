SELECT
  CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(d)) * CAST((200 * abs(sum(d)) + count(*) * 60000000) // (2 * count(*) * 60000000) AS DOUBLE) / 100 END AS avg_minutes,
  CASE WHEN count(*) = 0 THEN NULL ELSE sign(sum(d)) * CAST((200 * abs(sum(d)) + count(*) * 3600000000) // (2 * count(*) * 3600000000) AS DOUBLE) / 100 END AS avg_hours
FROM (SELECT CAST(epoch_us(m2.created_at) - epoch_us(m1.created_at) AS HUGEINT) AS d
      FROM fact_messages m2 JOIN fact_messages m1 ON m2.reply_to_id = m1.message_id
      WHERE epoch_us(m2.created_at) - epoch_us(m1.created_at) < 604800000000)
