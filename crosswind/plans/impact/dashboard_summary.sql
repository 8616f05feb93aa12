-- uses: flagged_with_aircraft
SELECT
    coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(origin) = 0 THEN 'origin' END,
        CASE WHEN grouping(carrier) = 0 THEN 'carrier' END, CASE WHEN grouping(manufacturer) = 0 THEN 'manufacturer' END
    ), ''), 'all') AS grouped_by,
    month, origin, carrier, manufacturer, count(*) AS flights, count(*) FILTER (bad_wx_flag = 1) AS bad_flights,
    count(*) FILTER (delayed) AS delayed_flights, count(*) FILTER (bad_wx_flag = 1 AND delayed) AS bad_delayed,
    avg(arr_delay) AS mean_arr_delay
FROM flagged_with_aircraft
GROUP BY CUBE (month, origin, carrier, manufacturer)
HAVING count(*) > 0
