-- uses: build_station_map
SELECT * FROM build_station_map
