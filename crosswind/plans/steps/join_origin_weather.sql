-- uses: matched_readings
SELECT row_ord, CASE WHEN wx_score IS NOT NULL THEN airport END AS station, wx_score
FROM matched_readings WHERE flight_end = 'origin'
