-- uses: flight_ends, airport_readings
WITH observed AS (
    SELECT month, station AS airport, count(*) AS readings FROM airport_readings GROUP BY ALL
), flown AS (
    SELECT month, airport, count(*) FILTER (flight_end = 'origin') AS departures
    FROM flight_ends WHERE month IS NOT NULL GROUP BY ALL
)
SELECT month, sum(departures)::BIGINT AS flights, count(airport) AS airports, count(usaf) AS mapped_airports,
    count(readings) AS airports_with_weather, coalesce(sum(readings), 0)::BIGINT AS weather_rows
FROM flown LEFT JOIN build_station_map USING (airport) LEFT JOIN observed USING (month, airport)
GROUP BY month
