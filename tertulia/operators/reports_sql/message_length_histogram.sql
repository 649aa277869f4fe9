SELECT bucket, count(*) AS messages,
  CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM fact_messages))
       // (2 * (SELECT count(*) FROM fact_messages)) AS DOUBLE) / 100 AS pct
FROM (SELECT CASE WHEN message_length = 0 THEN '0' WHEN message_length <= 50 THEN '1-50'
        WHEN message_length <= 100 THEN '51-100' WHEN message_length <= 200 THEN '101-200'
        WHEN message_length <= 500 THEN '201-500' ELSE '500+' END AS bucket,
        CASE WHEN message_length = 0 THEN 0 WHEN message_length <= 50 THEN 1 WHEN message_length <= 100 THEN 51
        WHEN message_length <= 200 THEN 101 WHEN message_length <= 500 THEN 201 ELSE 501 END AS lo
      FROM fact_messages)
GROUP BY bucket, lo ORDER BY lo
