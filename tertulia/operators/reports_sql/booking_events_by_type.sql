SELECT event_type, count(*) AS events, count(DISTINCT booking_id) AS bookings
FROM fact_booking_events GROUP BY 1 ORDER BY events DESC, 1
