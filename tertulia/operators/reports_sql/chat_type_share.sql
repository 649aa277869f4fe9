SELECT type, count(*) AS chats,
  CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM dim_chats))
       // (2 * (SELECT count(*) FROM dim_chats)) AS DOUBLE) / 100 AS pct
FROM dim_chats GROUP BY type ORDER BY chats DESC, type
