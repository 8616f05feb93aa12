-- uses: flag_flights_utc
WITH hours AS (
    SELECT station, ts_utc, epoch(ts_utc) AS second, max(wx_score) AS score FROM airport_readings GROUP BY ALL
), departures AS (
    SELECT row_ord, origin, epoch(sched_utc) AS leaves FROM flag_flights_utc JOIN flight_logs USING (row_ord)
    WHERE sched_utc IS NOT NULL
)
SELECT row_ord, max(ts_utc) AS reading_ts, floor((leaves - max(second)) / 60)::INT AS age_minutes,
    arg_max(score, second) AS wx_score, count(score)::INT AS known_hours, (count(*) FILTER (score = 1))::INT AS bad_hours
FROM departures LEFT JOIN hours ON station = origin AND second BETWEEN leaves - 6 * 3600 AND leaves
GROUP BY row_ord, leaves
