-- uses: flagged_flights
SELECT airport, month, flight_end, count(*) AS flights,
    count(*) FILTER (score = 1) AS bad_flights, count(*) FILTER (score IS NULL) AS unknown_flights,
    avg(delayed::INT) FILTER (score = 1) AS delay_rate_bad, avg(delayed::INT) FILTER (score = 0) AS delay_rate_good
FROM (
    SELECT origin AS airport, month, 'origin' AS flight_end, origin_score AS score, delayed FROM flagged_flights
    UNION ALL
    SELECT dest, month, 'dest', dest_score, delayed FROM flagged_flights
)
WHERE airport IS NOT NULL
GROUP BY ALL
