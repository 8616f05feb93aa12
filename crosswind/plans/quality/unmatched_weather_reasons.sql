-- uses: weather_file_manifest, flag_flights
SELECT e.airport, flight_end,
    CASE
        WHEN e.flight_date IS NULL THEN 'no_date'
        WHEN e.airport IS NULL THEN 'no_airport'
        WHEN e.hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
        WHEN status <> 'ok' THEN status
        WHEN CASE WHEN flight_end = 'origin' THEN origin_score ELSE dest_score END IS NULL THEN 'missing_hour'
        ELSE 'matched'
    END AS reason,
    count(*) AS flights
FROM flight_ends e
LEFT JOIN flag_flights f ON f.row_ord = e.row_ord
LEFT JOIN weather_file_manifest m ON m.airport = e.airport AND m.month = e.month
GROUP BY ALL
