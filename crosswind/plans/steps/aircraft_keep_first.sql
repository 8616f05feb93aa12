-- uses: build_aircraft_lookup
SELECT tail_std, manufacturer, model, typecode FROM build_aircraft_lookup
