-- uses: airport_readings
SELECT flight_date, hour, station, wx_score, ts_utc FROM airport_readings
