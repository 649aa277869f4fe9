SELECT message_id,
  CASE WHEN contains(lower(body), 'sala') OR contains(lower(body), 'room') THEN 'room'
       WHEN contains(lower(body), 'tour') THEN 'tour'
       WHEN contains(lower(body), 'mesa') OR contains(lower(body), 'table') THEN 'table'
       ELSE 'generic' END AS booking_type
FROM fact_messages
