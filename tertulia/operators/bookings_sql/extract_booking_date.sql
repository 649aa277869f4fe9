WITH parts AS (
  SELECT message_id, created_at AS now, lower(body) AS t,
    CASE WHEN contains(lower(body), 'mañana') OR contains(lower(body), 'tomorrow') THEN created_at + INTERVAL 1 DAY END AS tomorrow,
    CAST(try_cast(regexp_extract(lower(body), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS TIMESTAMP) AS explicit_day,
    regexp_extract(lower(body), '(\d{1,2}):(\d{2})', 1) AS hh,
    regexp_extract(lower(body), '(\d{1,2}):(\d{2})', 2) AS mm
  FROM fact_messages
),
staged AS (SELECT *, coalesce(explicit_day, tomorrow) AS so_far FROM parts)
SELECT message_id,
  CASE WHEN hh <> '' AND CAST(hh AS INTEGER) <= 23 AND CAST(mm AS INTEGER) <= 59
    THEN CAST(CAST(coalesce(so_far, now) AS DATE) AS TIMESTAMP) + to_hours(CAST(hh AS INTEGER)) + to_minutes(CAST(mm AS INTEGER))
    ELSE so_far END AS booking_date
FROM staged
