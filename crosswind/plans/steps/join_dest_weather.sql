-- uses: matched_readings
SELECT row_ord, CASE WHEN wx_score IS NOT NULL THEN airport END AS station_destwx, wx_score AS wx_score_destwx
FROM matched_readings WHERE flight_end = 'dest'
