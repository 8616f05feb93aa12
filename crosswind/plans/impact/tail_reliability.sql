-- uses: flagged_with_aircraft
SELECT *, on_time / bad_flights AS reliability, sum(on_time) OVER maker / sum(bad_flights) OVER maker AS maker_reliability
FROM (
    SELECT tail_std, manufacturer, count(*) AS bad_flights, count(*) FILTER (arr_delay <= 30) AS on_time,
        count(*) FILTER (arr_delay > 30) AS delayed, count(*) FILTER (arr_delay IS NULL) AS unfinished
    FROM flagged_with_aircraft
    WHERE bad_wx_flag = 1 AND tail_std IS NOT NULL
    GROUP BY tail_std, manufacturer
)
WINDOW maker AS (PARTITION BY manufacturer)
QUALIFY bad_flights >= 5
