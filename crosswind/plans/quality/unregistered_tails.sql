-- uses: keyed_flights, build_aircraft_lookup
SELECT f.tail_std, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date,
    other.tail_std AS suggested_tail
FROM keyed_flights f
LEFT JOIN build_aircraft_lookup other
    ON other.tail_std = CASE WHEN f.tail_std LIKE 'N%' THEN substr(f.tail_std, 2) ELSE 'N' || f.tail_std END
WHERE f.tail_std IS NOT NULL AND f.tail_std NOT IN (SELECT tail_std FROM build_aircraft_lookup)
GROUP BY f.tail_std, other.tail_std
