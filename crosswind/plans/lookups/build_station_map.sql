-- uses: station_candidates
SELECT airport, usaf, wban FROM station_candidates
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY row_ord DESC) = 1
