-- uses: valid_messages
SELECT flight_id, message_id, status, event_time, min(event_time) OVER (PARTITION BY flight_id) AS first_event_time,
    tail_std, origin, dest, dep_delay, arr_delay
FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, message_id DESC) = 1
