-- uses: flagged_flights
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY delay_rate_bad))::INT AS rank
    FROM (
        SELECT month, carrier, count(*) AS flights, count(*) FILTER (bad_wx_flag = 1) AS bad_flights,
            avg(delayed::INT) FILTER (bad_wx_flag = 1) AS delay_rate_bad,
            avg(delayed::INT) FILTER (bad_wx_flag = 0) AS delay_rate_good
        FROM flagged_flights WHERE carrier IS NOT NULL GROUP BY month, carrier
    )
    WHERE bad_flights > 0
)
SELECT r.*, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.carrier = r.carrier AND p.month + INTERVAL 1 MONTH = r.month
