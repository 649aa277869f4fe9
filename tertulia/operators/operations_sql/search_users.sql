SELECT q.query, u.user_id
FROM (VALUES ('ka'), ('ÑE'), ('ló '), ('tequixi')) AS q(query)
JOIN dim_users u ON u.user_id <> 2
  AND (contains(lower(u.handle), lower(q.query)) OR contains(lower(u.display_name), lower(q.query)))
