-- uses: flagged_flights
WITH taken AS (
    SELECT *, isodow(flight_date) AS weekday FROM flagged_flights WHERE origin IS NOT NULL AND hour BETWEEN 0 AND 23
), cells AS (
    SELECT origin, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT origin, unnest(range(168)) AS slot FROM (SELECT DISTINCT origin FROM taken))
)
SELECT origin, weekday, hour, count(row_ord) AS flights, count(*) FILTER (bad_wx_flag = 1) AS bad_flights,
    count(*) FILTER (bad_wx_flag = 1 AND delayed) AS bad_delayed,
    avg(bad_wx_flag) AS bad_share, avg(delayed::INT) FILTER (bad_wx_flag = 1) AS delay_rate_bad
FROM cells LEFT JOIN taken USING (origin, weekday, hour)
GROUP BY ALL
