WITH ex AS (SELECT handle, min(user_id) AS uid FROM dim_users WHERE handle IS NOT NULL AND handle <> '' GROUP BY handle),
fresh AS (
  SELECT handle, min(seq) AS first_seq FROM user_requests
  WHERE handle IS NOT NULL AND handle <> '' AND handle NOT IN (SELECT handle FROM ex) GROUP BY handle
),
num AS (
  SELECT handle, first_seq, (SELECT coalesce(max(user_id), 0) FROM dim_users) + row_number() OVER (ORDER BY first_seq) AS uid
  FROM fresh
)
SELECT r.seq, r.handle,
  CASE WHEN r.handle IS NULL OR r.handle = '' THEN NULL ELSE coalesce(ex.uid, num.uid) END AS user_id,
  CASE WHEN r.handle IS NULL OR r.handle = '' THEN 'rejected' WHEN ex.uid IS NOT NULL THEN 'conflict'
       WHEN r.seq = num.first_seq THEN 'created' ELSE 'conflict' END AS outcome
FROM user_requests r LEFT JOIN ex ON ex.handle = r.handle LEFT JOIN num ON num.handle = r.handle
