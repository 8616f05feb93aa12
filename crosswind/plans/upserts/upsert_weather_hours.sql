-- uses: hourly_weather, stream_weather_hours
SELECT station, ts_utc, coalesce(f.score, l.wx_score) AS wx_score,
    CASE WHEN f.score IS NULL THEN 'live' ELSE 'file' END AS source, l.wx_score AS live_score
FROM (SELECT station, ts_utc, max(wx_score) AS score FROM hourly_weather GROUP BY ALL) f
FULL JOIN stream_weather_hours l USING (station, ts_utc)
