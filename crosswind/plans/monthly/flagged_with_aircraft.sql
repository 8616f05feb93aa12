-- uses: flagged_flights, build_aircraft_lookup
SELECT f.*, coalesce(a.manufacturer, 'UNKNOWN') AS manufacturer, a.model
FROM flagged_flights f LEFT JOIN build_aircraft_lookup a ON a.tail_std = f.tail_std
