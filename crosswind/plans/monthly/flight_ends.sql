-- uses: keyed_flights
SELECT *, 'origin' AS flight_end, origin AS airport FROM keyed_flights
UNION ALL
SELECT *, 'dest', dest FROM keyed_flights
