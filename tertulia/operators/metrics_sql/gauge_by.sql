WITH s AS (SELECT DISTINCT ON (metric, labels, ts) * FROM metric_samples WHERE metric = 'websocket_connections_active'),
latest AS (
  SELECT labels, make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000) AS t, arg_max(value, ts) AS value
  FROM s GROUP BY labels, 2
)
SELECT t, '{' || CASE WHEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) <> ''
                 THEN 'instance="' || regexp_extract(labels, '[{,]instance="([^"]*)"', 1) || '"' ELSE '' END || '}' AS labels,
  sum(value) AS value
FROM latest GROUP BY 1, 2
