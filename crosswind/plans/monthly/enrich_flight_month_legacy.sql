-- uses: enriched_months
SELECT fl_date, op_unique_carrier, tail_num, origin, dest, dep_time, crs_dep_time, dep_delay, arr_delay,
    flight_date, hour, station, origin_legacy AS wx_score, station_destwx, dest_legacy AS wx_score_destwx,
    coalesce(origin_legacy = 1 OR dest_legacy = 1, false)::INT AS bad_wx_flag
FROM enriched_months
WHERE month = DATE '2023-12-01'
