-- uses: flagged_flights
SELECT carrier, bad_wx_flag, count(*) AS flights, quantile_cont(arr_delay, 0.5) AS p50,
    quantile_cont(arr_delay, 0.9) AS p90, quantile_cont(arr_delay, 0.99) AS p99, max(arr_delay) AS max_delay
FROM flagged_flights
WHERE arr_delay IS NOT NULL
GROUP BY carrier, bad_wx_flag
