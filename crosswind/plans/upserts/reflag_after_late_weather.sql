-- uses: flagged_flights, stream_weather_hours
WITH live AS (
    SELECT station, timezone('UTC', ts_utc)::DATE AS day, hour(timezone('UTC', ts_utc)) AS hour, wx_score
    FROM stream_weather_hours
)
SELECT row_ord, flight_date,
    coalesce(f.origin_score, o.wx_score) AS origin_score, coalesce(f.dest_score, d.wx_score) AS dest_score,
    bad_wx_flag AS old_flag,
    greatest(coalesce(f.origin_score, o.wx_score), coalesce(f.dest_score, d.wx_score), 0) AS new_flag
FROM flagged_flights f
LEFT JOIN live o ON o.station = origin AND o.day = flight_date AND o.hour = f.hour
LEFT JOIN live d ON d.station = dest AND d.day = flight_date AND d.hour = f.hour
WHERE (f.origin_score IS NULL AND o.wx_score IS NOT NULL) OR (f.dest_score IS NULL AND d.wx_score IS NOT NULL)
