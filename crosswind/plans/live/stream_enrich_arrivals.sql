-- uses: valid_messages, hourly_weather, build_aircraft_lookup
WITH hours AS (
    SELECT station, epoch(ts_utc) / 3600 AS hour, max(wx_score) AS score FROM hourly_weather GROUP BY 1, 2
)
SELECT message_id, flight_id, o.score AS origin_score, d.score AS dest_score, greatest(o.score, d.score, 0) AS bad_wx_flag,
    l.score AS landing_score, coalesce(arr_delay > 30, false) AS delayed,
    coalesce(manufacturer, 'UNKNOWN') AS manufacturer, model
FROM valid_messages
LEFT JOIN hours o ON o.station = origin AND o.hour = floor(epoch(sched_dep) / 3600)
LEFT JOIN hours d ON d.station = dest AND d.hour = floor(epoch(sched_dep) / 3600)
LEFT JOIN hours l ON l.station = dest AND l.hour = floor(epoch(event_time) / 3600)
LEFT JOIN build_aircraft_lookup USING (tail_std)
WHERE status = 'arrived'
