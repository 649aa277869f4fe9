WITH s AS (SELECT DISTINCT ON (metric, labels, ts) metric, labels, ts, value FROM metric_samples WHERE metric IN ('pg_stat_database_xact_commit', 'pg_stat_database_xact_rollback')),
p AS (
  SELECT *, lag(ts) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev_ts,
    lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev_value FROM s
),
inc AS (SELECT *, CASE WHEN value < prev_value THEN value ELSE value - prev_value END AS increase FROM p),
steps AS (
  SELECT DISTINCT metric, labels, ((epoch_us(ts) + 59999999) // 60000000 + k) * 60000000 AS t_us
  FROM inc, range(0, 5) AS r(k)
),
win AS (
  SELECT st.metric, st.labels, st.t_us, i.ts, i.prev_ts, i.increase
  FROM steps st JOIN inc i ON i.metric = st.metric AND i.labels = st.labels
   AND epoch_us(i.ts) > st.t_us - 300000000 AND epoch_us(i.ts) <= st.t_us
),
rates AS (
  SELECT metric, labels, make_timestamp(t_us) AS t, t_us,
    coalesce(sum(CASE WHEN prev_ts IS NOT NULL AND epoch_us(prev_ts) > t_us - 300000000 THEN increase END), 0)
      / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0) AS rate
  FROM win GROUP BY metric, labels, t_us HAVING count(*) >= 2
)
, g AS (
  SELECT metric, labels, make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000) AS t, arg_max(value, ts) AS value
  FROM (SELECT DISTINCT ON (metric, labels, ts) * FROM metric_samples
        WHERE metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes'))
  GROUP BY 1, 2, 3
)
SELECT 'transactions' AS name, a.t, a.labels, a.rate + b.rate AS value
FROM rates a JOIN rates b ON a.t = b.t AND a.labels = b.labels
WHERE a.metric = 'pg_stat_database_xact_commit' AND b.metric = 'pg_stat_database_xact_rollback'
UNION ALL
SELECT 'memory_used_pct', a.t, a.labels, 100 * (1 - a.value / b.value)
FROM g a JOIN g b ON a.t = b.t AND a.labels = b.labels
WHERE a.metric = 'node_memory_MemAvailable_bytes' AND b.metric = 'node_memory_MemTotal_bytes'
