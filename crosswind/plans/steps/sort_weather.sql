-- uses: hourly_weather
SELECT * FROM hourly_weather ORDER BY station, ts_utc
