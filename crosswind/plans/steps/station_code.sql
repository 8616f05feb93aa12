-- uses: filter_us_stations
SELECT row_ord, icao, substr(icao, 2) AS airport FROM filter_us_stations
