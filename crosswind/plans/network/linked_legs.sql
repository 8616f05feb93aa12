-- uses: flagged_flights
SELECT *, coalesce(lag(dest) OVER day = origin, false) AS linked, lag(row_ord) OVER day AS previous_row_ord,
    lag(bad_wx_flag) OVER day AS previous_flag, lag(arr_delay) OVER day AS previous_delay
FROM (
    SELECT * FROM flagged_flights WHERE tail_std IS NOT NULL AND sched_local IS NOT NULL
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY tail_std, flight_date, sched_local)
)
WINDOW day AS (PARTITION BY tail_std, flight_date ORDER BY sched_local)
