-- uses: flight_ends
SELECT row_ord, flight_end, airport FROM flight_ends
