-- uses: keyed_flights, build_aircraft_lookup
SELECT row_ord, tail_std, manufacturer, model, typecode FROM keyed_flights LEFT JOIN build_aircraft_lookup USING (tail_std)
