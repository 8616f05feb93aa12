-- uses: flagged_with_aircraft
SELECT manufacturer, model, count(DISTINCT tail_std) AS aircraft, count(*) AS flights,
    count(*) FILTER (bad_wx_flag = 1) AS bad_flights, avg(bad_wx_flag) AS bad_share,
    avg(delayed::INT) FILTER (bad_wx_flag = 1) AS delay_rate_bad, (rank() OVER (ORDER BY sum(bad_wx_flag) DESC))::INT AS rank
FROM flagged_with_aircraft
GROUP BY manufacturer, model
