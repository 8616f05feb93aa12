-- uses: valid_messages
WITH flights AS (
    SELECT flight_id, min(event_time) FILTER (status = 'departed' AND NOT late) AS departed_at,
        departed_at + INTERVAL 8 HOUR AS deadline,
        min(sent_at) FILTER (status IN ('arrived', 'diverted', 'cancelled')) AS closed_at
    FROM valid_messages
    GROUP BY flight_id
)
SELECT * FROM flights
WHERE deadline < (SELECT max(sent_at) FROM valid_messages) AND (closed_at IS NULL OR closed_at > deadline)
