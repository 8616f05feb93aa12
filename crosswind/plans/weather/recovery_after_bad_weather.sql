-- uses: flagged_flights
WITH departures AS (
    SELECT *, epoch(flight_date) / 3600 + hour AS leaves FROM flagged_flights WHERE origin_score = 0
), bad AS (
    SELECT DISTINCT station, epoch(ts_utc) / 3600 AS was_bad FROM airport_readings WHERE wx_score = 1
)
SELECT origin, (leaves - was_bad)::INT AS hours_since, count(*) AS flights,
    avg(delayed::INT) AS delay_rate, avg(dep_delay) AS mean_dep_delay
FROM departures ASOF JOIN bad ON origin = station AND leaves > was_bad
GROUP BY 1, 2
HAVING hours_since <= 12
