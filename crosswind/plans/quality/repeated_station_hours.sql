-- uses: airport_readings, flight_ends
WITH repeated AS (
    SELECT station, ts_utc, flight_date, hour, count(*) AS readings, count(DISTINCT wx_score) = 2 AS scores_differ
    FROM airport_readings GROUP BY ALL HAVING count(*) > 1
)
SELECT station, ts_utc, readings, scores_differ,
    count(*) FILTER (flight_end = 'origin') AS departures, count(*) FILTER (flight_end = 'dest') AS arrivals
FROM repeated r LEFT JOIN flight_ends f ON f.airport = station AND f.flight_date = r.flight_date AND f.hour = r.hour
GROUP BY ALL
