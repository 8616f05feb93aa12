-- uses: flagged_flights
WITH days AS (
    SELECT origin, flight_date, count(*) AS flights, count(*) FILTER (bad_wx_flag = 1) AS bad_flights,
        count(*) FILTER (delayed) AS delayed_flights
    FROM flagged_flights GROUP BY ALL
)
SELECT d.*, sum(w.flights)::BIGINT AS flights_7d,
    sum(w.bad_flights) / sum(w.flights) AS bad_share_7d, sum(w.delayed_flights) / sum(w.flights) AS delay_rate_7d
FROM days d JOIN days w ON w.origin = d.origin AND w.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY ALL
