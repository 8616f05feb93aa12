-- uses: valid_readings
SELECT file_name, line_no, ts_utc FROM valid_readings WHERE month = DATE '2023-12-01'
