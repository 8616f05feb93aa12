-- uses: keyed_flights
SELECT row_ord, crs_dep_time, hour FROM keyed_flights
