-- uses: keyed_flights, flag_flights_utc, build_aircraft_lookup
SELECT fl_date, op_unique_carrier, tail_num, origin, dest, dep_time, crs_dep_time, dep_delay, arr_delay,
    f.flight_date, f.hour, o.station, o.wx_score, d.station AS station_destwx, d.wx_score AS wx_score_destwx,
    greatest(o.wx_score, d.wx_score, 0) AS bad_wx_flag,
    f.tail_std, coalesce(manufacturer, 'UNKNOWN') AS manufacturer, model, typecode, sched_utc
FROM keyed_flights f
JOIN flag_flights_utc USING (row_ord)
LEFT JOIN airport_readings o ON o.station = origin AND epoch(o.ts_utc) / 3600 = floor(epoch(sched_utc) / 3600)
LEFT JOIN airport_readings d ON d.station = dest AND epoch(d.ts_utc) / 3600 = floor(epoch(sched_utc) / 3600)
LEFT JOIN build_aircraft_lookup a ON a.tail_std = f.tail_std
WHERE f.flight_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
