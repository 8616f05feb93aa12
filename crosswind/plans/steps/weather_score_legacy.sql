-- uses: scored_readings
SELECT file_name, line_no, legacy_score AS wx_score FROM scored_readings
