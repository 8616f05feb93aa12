-- uses: scored_readings, build_station_map
SELECT r.*, m.airport AS station FROM scored_readings r JOIN build_station_map m USING (usaf, wban)
