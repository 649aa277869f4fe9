WITH s AS (SELECT DISTINCT ON (metric, labels, ts) metric, labels, ts, value FROM metric_samples WHERE metric IN ('http_requests_total', 'pg_stat_database_blks_hit', 'pg_stat_database_blks_read')),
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
, per AS (
  SELECT t,
    sum(CASE WHEN metric = 'http_requests_total' AND regexp_full_match(regexp_extract(labels, '[{,]status_code="([^"]*)"', 1), '5..') THEN rate END) AS err,
    sum(CASE WHEN metric = 'http_requests_total' THEN rate END) AS req,
    sum(CASE WHEN metric = 'pg_stat_database_blks_hit' THEN rate END) AS hit,
    sum(CASE WHEN metric = 'pg_stat_database_blks_read' THEN rate END) AS rd
  FROM rates GROUP BY t
)
SELECT t, 'error_share' AS ratio, coalesce(err, 0) / req AS value FROM per WHERE req IS NOT NULL AND req <> 0
UNION ALL
SELECT t, 'cache_hit', coalesce(hit, 0) / (coalesce(hit, 0) + coalesce(rd, 0)) FROM per
WHERE (hit IS NOT NULL OR rd IS NOT NULL) AND coalesce(hit, 0) + coalesce(rd, 0) <> 0
