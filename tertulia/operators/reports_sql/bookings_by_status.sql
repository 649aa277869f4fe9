SELECT status, count(*) AS bookings,
  CAST((20000 * CAST(count(*) AS HUGEINT) + (SELECT count(*) FROM fact_bookings))
       // (2 * (SELECT count(*) FROM fact_bookings)) AS DOUBLE) / 100 AS pct
FROM fact_bookings GROUP BY status ORDER BY bookings DESC, status
