-- uses: distinct_airports, build_station_map
SELECT month, airport FROM distinct_airports JOIN build_station_map USING (airport)
