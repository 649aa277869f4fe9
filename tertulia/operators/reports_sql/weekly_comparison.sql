SELECT coalesce(m.week, r.week, b.week) AS week,
  coalesce(m.n, 0) AS messages, coalesce(r.n, 0) AS reacted_messages, coalesce(b.n, 0) AS bookings
FROM (SELECT CAST(date_trunc('week', created_day) AS DATE) AS week, count(*) AS n FROM fact_messages
      WHERE created_day >= DATE '2023-11-11' GROUP BY 1) m
FULL OUTER JOIN (SELECT CAST(date_trunc('week', created_day) AS DATE) AS week, count(DISTINCT message_id) AS n
      FROM fact_reactions WHERE created_day >= DATE '2023-11-11' GROUP BY 1) r ON r.week = m.week
FULL OUTER JOIN (SELECT CAST(date_trunc('week', created_day) AS DATE) AS week, count(*) AS n FROM fact_bookings
      WHERE created_day >= DATE '2023-11-11' GROUP BY 1) b ON b.week = coalesce(m.week, r.week)
ORDER BY 1
