-- uses: keyed_flights
SELECT row_ord, arr_delay, delayed FROM keyed_flights
