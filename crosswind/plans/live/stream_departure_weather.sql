-- uses: valid_messages, scored_reports, build_station_map
WITH reports AS (
    SELECT airport, observed_at, observed_at + INTERVAL 60 MINUTE AS stands_until, wx_score
    FROM scored_reports JOIN build_station_map ON station_key = printf('%06d-%05d', usaf, wban)
    WHERE timely
), scored AS (
    SELECT message_id, flight_id, origin, event_time,
        (SELECT max(wx_score) FROM reports WHERE airport = origin AND event_time BETWEEN observed_at AND stands_until) AS origin_score,
        (SELECT max(wx_score) FROM reports WHERE airport = dest AND event_time BETWEEN observed_at AND stands_until) AS dest_score
    FROM valid_messages
    WHERE status = 'departed' AND NOT late
)
SELECT *, greatest(origin_score, dest_score, 0) AS bad_wx_flag FROM scored
