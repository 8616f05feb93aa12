-- uses: stream_weather_hours, hourly_weather
SELECT station, count(*) AS live_hours, count(file_score) AS compared_hours,
    count(*) FILTER (wx_score = 1 AND file_score = 1) AS confirmed_bad,
    count(*) FILTER (wx_score = 1 AND file_score = 0) AS false_alarms,
    count(*) FILTER (wx_score = 0 AND file_score = 1) AS missed_bad,
    (false_alarms + missed_bad) / nullif(compared_hours, 0) AS overturn_rate
FROM stream_weather_hours
LEFT JOIN (SELECT station, ts_utc, max(wx_score) AS file_score FROM hourly_weather GROUP BY ALL) USING (station, ts_utc)
GROUP BY station
