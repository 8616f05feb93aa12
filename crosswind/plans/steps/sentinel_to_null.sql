-- uses: valid_readings
SELECT * EXCLUDE (flight_date, hour, month, usaf, wban, ts_utc, wind_kt) FROM valid_readings
