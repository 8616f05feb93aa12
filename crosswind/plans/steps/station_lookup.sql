-- uses: airport_readings
SELECT file_name, line_no, usaf, wban, station FROM airport_readings
