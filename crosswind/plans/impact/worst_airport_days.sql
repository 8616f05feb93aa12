-- uses: flagged_flights
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY delay_minutes DESC, flight_date, origin))::INT AS rank,
    origin, flight_date, bad_flights, cancelled_flights, delay_minutes
FROM (
    SELECT month, origin, flight_date, count(*) AS bad_flights, count(*) FILTER (dep_time IS NULL) AS cancelled_flights,
        coalesce(sum(arr_delay) FILTER (arr_delay > 0), 0) AS delay_minutes
    FROM flagged_flights WHERE origin_score = 1 GROUP BY ALL
)
QUALIFY rank <= 10
