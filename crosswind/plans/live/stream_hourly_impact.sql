-- uses: stream_departure_weather
SELECT d.origin, to_timestamp(floor(epoch(d.event_time) / 3600) * 3600) AS window_start,
    count(*) AS departures, count(*) FILTER (bad_wx_flag = 1) AS bad_departures,
    count(*) FILTER (dep_delay > 30) AS delayed_departures,
    count(*) FILTER (bad_wx_flag = 1 AND dep_delay > 30) AS bad_delayed, avg(dep_delay) AS mean_dep_delay
FROM stream_departure_weather d JOIN valid_messages USING (message_id)
WHERE d.origin IS NOT NULL
GROUP BY 1, 2
