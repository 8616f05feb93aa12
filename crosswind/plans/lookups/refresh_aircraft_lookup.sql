-- uses: build_aircraft_lookup
WITH earlier AS (
    SELECT * FROM register_entries
    WHERE listed_on IS NULL OR listed_on < DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY tail_std ORDER BY registry = 'global', row_ord) = 1
)
SELECT l.*,
    CASE
        WHEN e.tail_std IS NULL THEN 'inserted'
        WHEN l.manufacturer IS DISTINCT FROM e.manufacturer OR l.model IS DISTINCT FROM e.model
            OR l.typecode IS DISTINCT FROM e.typecode THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM build_aircraft_lookup l LEFT JOIN earlier e ON e.tail_std = l.tail_std
