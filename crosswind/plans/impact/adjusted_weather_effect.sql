-- uses: flagged_flights
WITH strata AS (
    SELECT carrier, sum(bad_wx_flag) AS bad, count(*) FILTER (bad_wx_flag = 1 AND delayed) AS observed,
        avg(delayed::INT) FILTER (bad_wx_flag = 0) AS good_rate
    FROM flagged_flights
    WHERE carrier IS NOT NULL AND origin IS NOT NULL
    GROUP BY carrier, origin, month, hour
    HAVING count(DISTINCT bad_wx_flag) = 2
)
SELECT carrier, count(*) AS strata, sum(bad)::BIGINT AS bad_flights, sum(observed)::BIGINT AS observed_delays,
    sum(bad * good_rate) AS expected_delays, sum(observed) / nullif(sum(bad * good_rate), 0) AS risk_ratio
FROM strata
GROUP BY carrier
