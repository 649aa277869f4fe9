WITH ev AS (SELECT DISTINCT connection_id, status, ts FROM connection_events),
w AS (SELECT ev.status, (epoch_us(ev.ts) // 60000000 - k) * 60000000 AS start_us FROM ev, range(0, 5) AS r(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end, status,
  count(*) AS n, count(*) / 300.0 AS rate
FROM w GROUP BY start_us, status
