-- uses: flagged_flights
WITH weeks AS (
    SELECT origin, dest, week,
        sum(bad_wx_flag) * sum(count(*)) OVER network > sum(sum(bad_wx_flag)) OVER network * count(*) AS adverse
    FROM (SELECT *, date_trunc('week', flight_date)::DATE AS week FROM flagged_flights)
    WHERE origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY origin, dest, week
    WINDOW network AS (PARTITION BY week)
), runs AS (
    SELECT origin, dest, count(*) AS length
    FROM (
        SELECT *, week - 7 * (row_number() OVER (PARTITION BY origin, dest ORDER BY week))::INT AS run
        FROM weeks WHERE adverse
    )
    GROUP BY origin, dest, run
)
SELECT origin, dest, count(*) AS weeks, count(*) FILTER (adverse) AS adverse_weeks,
    coalesce(max(longest), 0) AS longest_run, 2 * count(*) FILTER (adverse) > count(*) AS consistent
FROM weeks LEFT JOIN (SELECT origin, dest, max(length) AS longest FROM runs GROUP BY ALL) USING (origin, dest)
GROUP BY origin, dest
