WITH sides AS (
    SELECT *, split_part(coordinates, ',', 1) AS lon, substr(coordinates, strpos(coordinates, ',') + 1) AS lat
    FROM airport_codes
    WHERE contains(coordinates, ',')
)
SELECT * EXCLUDE (lat, lon),
    CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(lat AS DOUBLE)) THEN try_cast(lat AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(lon AS DOUBLE)) THEN try_cast(lon AS DOUBLE) END AS longitude
FROM sides
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
