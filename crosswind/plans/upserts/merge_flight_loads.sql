-- uses: keyed_flights
SELECT row_ord, flight_date, op_unique_carrier, tail_std, origin, dest, crs_dep_time, dep_time, dep_delay, arr_delay,
    loaded_at, min(loaded_at) OVER flight AS first_loaded_at
FROM keyed_flights
WHERE flight_date IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, op_unique_carrier, tail_std, origin, dest, crs_dep_time)
QUALIFY row_number() OVER (flight ORDER BY loaded_at DESC, row_ord DESC) = 1
