-- uses: keyed_flights
SELECT row_ord, tail_num, tail_std FROM keyed_flights
