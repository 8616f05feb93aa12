-- uses: keyed_flights, airport_readings, build_aircraft_lookup
SELECT f.fl_date, f.op_unique_carrier, f.tail_num, f.origin, f.dest, f.dep_time, f.crs_dep_time, f.dep_delay, f.arr_delay,
    f.flight_date, f.hour, o.station, o.wx_score, d.station AS station_destwx, d.wx_score AS wx_score_destwx,
    coalesce(o.wx_score = 1 OR d.wx_score = 1, false)::INT AS bad_wx_flag,
    f.tail_std, coalesce(a.manufacturer, 'UNKNOWN') AS manufacturer, a.model, a.typecode,
    f.month, o.legacy_score AS origin_legacy, d.legacy_score AS dest_legacy
FROM keyed_flights f
LEFT JOIN airport_readings o ON o.station = f.origin AND o.flight_date = f.flight_date AND o.hour = f.hour
LEFT JOIN airport_readings d ON d.station = f.dest AND d.flight_date = f.flight_date AND d.hour = f.hour
LEFT JOIN build_aircraft_lookup a ON a.tail_std = f.tail_std
WHERE f.flight_date IS NOT NULL
