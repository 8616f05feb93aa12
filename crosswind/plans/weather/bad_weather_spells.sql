-- uses: airport_readings, keyed_flights
WITH hours AS (
    SELECT *, epoch(ts_utc) / 3600 - row_number() OVER (PARTITION BY station ORDER BY ts_utc) AS spell
    FROM (SELECT DISTINCT station, ts_utc, flight_date, hour FROM airport_readings WHERE wx_score = 1)
)
SELECT station, min(ts_utc) AS spell_start, max(ts_utc) + INTERVAL 1 HOUR AS spell_end, count(DISTINCT ts_utc) AS hours,
    count(row_ord) AS departures, count(*) FILTER (delayed) AS delayed_departures
FROM hours h LEFT JOIN keyed_flights f ON origin = station AND f.flight_date = h.flight_date AND f.hour = h.hour
GROUP BY station, spell
