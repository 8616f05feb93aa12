-- uses: flagged_flights
SELECT origin,
    (row_number() OVER (PARTITION BY origin ORDER BY reliability DESC, bad_flights DESC, dest, carrier, crs_dep_time))::INT AS rank,
    dest, carrier, crs_dep_time, bad_flights, reliability
FROM (
    SELECT origin, dest, carrier, crs_dep_time, count(*) AS bad_flights, count(*) FILTER (arr_delay <= 30) / count(*) AS reliability
    FROM flagged_flights
    WHERE bad_wx_flag = 1 AND origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL AND crs_dep_time IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
QUALIFY rank <= 5
