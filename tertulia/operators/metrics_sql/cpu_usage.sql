WITH s AS (SELECT DISTINCT ON (metric, labels, ts) metric, labels, ts, value FROM metric_samples
           WHERE metric = 'node_cpu_seconds_total' AND regexp_extract(labels, '[{,]mode="([^"]*)"', 1) = 'idle'),
p AS (
  SELECT *, lag(ts) OVER (PARTITION BY labels ORDER BY ts) AS prev_ts, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev_value FROM s
),
steps AS (SELECT DISTINCT labels, ((epoch_us(ts) + 59999999) // 60000000 + k) * 60000000 AS t_us FROM p, range(0, 5) AS r(k)),
lastin AS (
  SELECT st.labels, st.t_us, arg_max(struct_pack(ts := p.ts, value := p.value, prev_ts := p.prev_ts, prev_value := p.prev_value), p.ts) AS l
  FROM steps st JOIN p ON p.labels = st.labels AND epoch_us(p.ts) > st.t_us - 300000000 AND epoch_us(p.ts) <= st.t_us
  GROUP BY st.labels, st.t_us
),
r AS (
  SELECT regexp_extract(labels, '[{,]instance="([^"]*)"', 1) AS instance, make_timestamp(t_us) AS t,
    (CASE WHEN l.value < l.prev_value THEN l.value ELSE l.value - l.prev_value END) / ((epoch_us(l.ts) - epoch_us(l.prev_ts)) / 1000000.0) AS rate
  FROM lastin WHERE l.prev_ts IS NOT NULL AND epoch_us(l.prev_ts) > t_us - 300000000
),
cpu AS (SELECT instance, t, 100 - 100 * avg(rate) AS pct FROM r GROUP BY 1, 2)
SELECT * FROM cpu
