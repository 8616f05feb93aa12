-- uses: flight_ends, airport_readings, placed_airports, placed_history
WITH unserved AS (
    SELECT airport FROM flight_ends WHERE airport IS NOT NULL EXCEPT SELECT station FROM airport_readings
), places AS (
    SELECT airport, latitude, longitude FROM unserved JOIN placed_airports ON iata_code = airport
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY ident) = 1
), stations AS (
    SELECT r.usaf, r.wban, latitude, longitude
    FROM (SELECT DISTINCT usaf, wban FROM valid_readings) r
    JOIN placed_history h ON try_cast(h.usaf AS INT) = r.usaf AND try_cast(h.wban AS INT) = r.wban
    WHERE regexp_full_match(h.usaf, '[0-9]+') AND regexp_full_match(h.wban, '[0-9]+')
      AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.usaf, r.wban ORDER BY row_ord DESC) = 1
), best AS (
    SELECT p.airport, n.*
    FROM places p, LATERAL (
        SELECT usaf, wban, 2 * 6371.0088 * asin(sqrt(least(1, greatest(0, pow(sin(radians(s.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2))))) AS distance_km
        FROM stations s ORDER BY distance_km, usaf, wban LIMIT 1
    ) n
)
SELECT airport, usaf, wban, distance_km FROM unserved LEFT JOIN best USING (airport)
