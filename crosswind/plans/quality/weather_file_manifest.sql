-- uses: distinct_airports, build_station_map, valid_readings
WITH needed AS (
    SELECT month, airport, printf('%06d-%05d-%d.gz', usaf, wban, year(month)) AS file_name
    FROM distinct_airports LEFT JOIN build_station_map USING (airport)
), counted AS (
    SELECT file_name, month, count(*) AS lines FROM valid_readings GROUP BY ALL
)
SELECT month, airport, file_name, coalesce(lines, 0) AS readings,
    CASE
        WHEN file_name IS NULL THEN 'no_station'
        WHEN file_name NOT IN (SELECT file_name FROM weather_lines) THEN 'no_file'
        WHEN lines IS NULL THEN 'empty_month'
        ELSE 'ok'
    END AS status
FROM needed LEFT JOIN counted USING (file_name, month)
