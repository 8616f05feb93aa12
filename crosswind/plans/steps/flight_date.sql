-- uses: keyed_flights
SELECT row_ord, fl_date, flight_date FROM keyed_flights
