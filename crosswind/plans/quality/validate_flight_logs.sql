-- uses: keyed_flights
SELECT row_ord, 'date' AS fault FROM keyed_flights WHERE flight_date IS NULL
UNION ALL
SELECT row_ord, 'time' FROM flight_logs
WHERE crs_dep_time IS NULL OR crs_dep_time NOT BETWEEN 0 AND 2400 OR crs_dep_time % 100 > 59
UNION ALL
SELECT row_ord, 'airport' FROM flight_logs
WHERE NOT coalesce(regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}'), false)
UNION ALL
SELECT row_ord, 'carrier' FROM flight_logs WHERE coalesce(op_unique_carrier, '') = ''
UNION ALL
SELECT row_ord, 'tail' FROM keyed_flights WHERE tail_std IS NULL
UNION ALL
SELECT row_ord, 'repeat' FROM flight_logs
QUALIFY row_number() OVER (
    PARTITION BY fl_date, op_unique_carrier, tail_num, origin, dest, dep_time, crs_dep_time, dep_delay, arr_delay
    ORDER BY row_ord
) > 1
