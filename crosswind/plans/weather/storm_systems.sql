-- uses: bad_weather_spells, placed_history
WITH RECURSIVE places AS (
    SELECT * FROM (
        SELECT airport, latitude, longitude FROM station_candidates JOIN placed_history USING (row_ord)
        QUALIFY row_number() OVER (PARTITION BY airport ORDER BY row_ord DESC) = 1
    )
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND airport IN (SELECT station FROM airport_readings)
), nearest AS (
    SELECT p.airport AS here, q.airport AS there FROM places p JOIN places q ON p.airport <> q.airport
    QUALIFY row_number() OVER (
        PARTITION BY p.airport
        ORDER BY 2 * 6371.0088 * asin(sqrt(least(1, greatest(0, pow(sin(radians(q.latitude - p.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(q.longitude - p.longitude) / 2), 2))))), q.airport
    ) <= 3
), spells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY spell_start, station) AS id FROM bad_weather_spells
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM (SELECT here, there FROM nearest UNION SELECT there, here FROM nearest)
    JOIN spells a ON a.station = here
    JOIN spells b ON b.station = there AND a.spell_start < b.spell_end AND b.spell_start < a.spell_end
), reached AS (
    SELECT id, id AS root FROM spells
    UNION
    SELECT target, root FROM reached JOIN links ON source = id WHERE root < target
)
SELECT arg_min(station, id) AS first_station, min(spell_start) AS system_start, max(spell_end) AS system_end,
    count(*) AS spells, count(DISTINCT station) AS airports,
    sum(departures)::BIGINT AS departures, sum(delayed_departures)::BIGINT AS delayed_departures
FROM spells JOIN (SELECT id, min(root) AS system FROM reached GROUP BY id) USING (id)
GROUP BY system
