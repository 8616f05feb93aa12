-- uses: valid_readings
SELECT file_name, line_no, ts_utc FROM valid_readings
