-- uses: linked_legs
WITH RECURSIVE chained AS (
    SELECT row_ord, row_ord AS root FROM linked_legs WHERE delayed AND NOT (linked AND coalesce(previous_delay > 30, false))
    UNION ALL
    SELECT leg.row_ord, root FROM chained JOIN linked_legs leg ON leg.previous_row_ord = chained.row_ord
    WHERE leg.linked AND leg.delayed
)
SELECT root AS root_row_ord, r.tail_std, r.flight_date, r.origin AS root_origin, r.bad_wx_flag AS root_flag,
    count(*) AS legs, sum(leg.arr_delay) AS delay_minutes,
    count(*) FILTER (r.bad_wx_flag = 1 AND leg.bad_wx_flag = 0) AS hidden_weather_legs
FROM chained JOIN linked_legs leg ON leg.row_ord = chained.row_ord JOIN linked_legs r ON r.row_ord = root
GROUP BY ALL
