-- uses: flagged_flights
SELECT origin, dest, count(*) AS flights,
    count(*) FILTER (origin_score = 1 AND coalesce(dest_score, 0) = 0) AS origin_only,
    count(*) FILTER (dest_score = 1 AND coalesce(origin_score, 0) = 0) AS dest_only,
    count(*) FILTER (origin_score = 1 AND dest_score = 1) AS both_ends,
    avg(delayed::INT) FILTER (bad_wx_flag = 1) AS delay_rate_bad,
    avg(delayed::INT) FILTER (bad_wx_flag = 0) AS delay_rate_good,
    avg(arr_delay) FILTER (bad_wx_flag = 1) - avg(arr_delay) FILTER (bad_wx_flag = 0) AS extra_minutes
FROM flagged_flights
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
