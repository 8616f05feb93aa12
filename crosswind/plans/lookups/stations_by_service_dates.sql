-- uses: flight_ends, build_station_map
WITH days AS (
    SELECT DISTINCT airport, flight_date FROM flight_ends WHERE airport IS NOT NULL AND flight_date IS NOT NULL
), periods AS (
    SELECT airport, usaf, wban, row_ord,
        coalesce(try_strptime(regexp_extract(begin_date, '^[0-9]{8}$'), '%Y%m%d')::DATE, DATE '0001-01-01') AS first_day,
        coalesce(try_strptime(regexp_extract(end_date, '^[0-9]{8}$'), '%Y%m%d')::DATE, DATE '9999-12-31') AS last_day
    FROM station_candidates
), serving AS (
    SELECT d.airport, d.flight_date, p.usaf, p.wban
    FROM days d LEFT JOIN periods p ON p.airport = d.airport AND d.flight_date BETWEEN p.first_day AND p.last_day
    QUALIFY row_number() OVER (PARTITION BY d.airport, d.flight_date ORDER BY p.row_ord DESC) = 1
)
SELECT s.*, (s.usaf IS DISTINCT FROM m.usaf) OR (s.wban IS DISTINCT FROM m.wban) AS differs
FROM serving s LEFT JOIN build_station_map m ON m.airport = s.airport
