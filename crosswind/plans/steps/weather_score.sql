-- uses: scored_readings
SELECT file_name, line_no, wx_score FROM scored_readings
