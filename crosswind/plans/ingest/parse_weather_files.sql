-- uses: valid_readings
SELECT * EXCLUDE (file_name, line_no, flight_date, hour, month) FROM valid_readings
