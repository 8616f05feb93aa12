-- uses: valid_readings
SELECT file_name, line_no, flight_date, hour FROM valid_readings
