SELECT rpad(dayname(min_day), 9, ' ') AS weekday, CAST(dow AS INTEGER) AS weekday_number, messages,
  CAST((200 * CAST(sum(messages) OVER () AS HUGEINT) + count(*) OVER ()) // (2 * count(*) OVER ()) AS DOUBLE) / 100
    AS avg_messages
FROM (SELECT dayofweek(created_day) AS dow, min(created_day) AS min_day, count(*) AS messages FROM fact_messages
      WHERE created_day >= DATE '2024-01-04' GROUP BY 1)
ORDER BY weekday_number
