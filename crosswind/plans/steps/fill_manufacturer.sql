-- uses: join_aircraft
SELECT * REPLACE (coalesce(manufacturer, 'UNKNOWN') AS manufacturer) FROM join_aircraft
