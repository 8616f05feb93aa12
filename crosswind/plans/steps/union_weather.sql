-- uses: airport_readings, weather_manifest
SELECT flight_date, hour, station, wx_score, ts_utc FROM airport_readings
WHERE file_name IN (SELECT file_name FROM weather_manifest)
