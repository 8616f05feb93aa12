SELECT DISTINCT message_id, flight_id,
    lower(regexp_replace(flight_status, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')) AS status,
    event_time, sent_at > event_time + INTERVAL 2 HOUR AS late, carrier,
    nullif(upper(regexp_replace(tail_num, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), '') AS tail_std,
    origin, dest, sched_dep, dep_delay, arr_delay, sent_at
FROM flight_feed
WHERE flight_id IS NOT NULL AND event_time IS NOT NULL
  AND status IN ('scheduled', 'delayed', 'departed', 'arrived', 'cancelled', 'diverted')
