-- uses: build_aircraft_lookup
WITH named AS (
    SELECT tail_std, registry, nullif(upper(regexp_replace(manufacturer, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), '') AS maker
    FROM register_entries
)
SELECT tail_std, string_agg(DISTINCT maker, '|' ORDER BY maker) AS makers,
    count(*) FILTER (n.registry = 'national') AS national_rows, count(*) FILTER (n.registry = 'global') AS global_rows,
    manufacturer AS chosen
FROM named n JOIN build_aircraft_lookup USING (tail_std)
GROUP BY tail_std, manufacturer
HAVING count(DISTINCT maker) > 1
