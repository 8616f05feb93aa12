-- uses: valid_readings
SELECT file_name, line_no, wind_ms_tenths, wind_kt FROM valid_readings
