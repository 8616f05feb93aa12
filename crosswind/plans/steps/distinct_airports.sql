-- uses: flight_ends
SELECT DISTINCT month, airport FROM flight_ends WHERE month IS NOT NULL AND airport IS NOT NULL
