-- uses: keyed_flights
SELECT row_ord, flight_date, hour, sched_local, tail_std FROM keyed_flights
