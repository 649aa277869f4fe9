SELECT r.seq, r.handle, u.user_id, u.user_id IS NOT NULL AS found
FROM user_requests r
LEFT JOIN (SELECT handle, min(user_id) AS user_id FROM dim_users WHERE handle <> '' GROUP BY handle) u ON u.handle = r.handle
