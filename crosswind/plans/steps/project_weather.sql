-- uses: airport_readings
SELECT flight_date, hour, station, wx_score FROM airport_readings
