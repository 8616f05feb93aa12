SELECT *,
    date_trunc('month', flight_date)::DATE AS month,
    coalesce(floor(crs_dep_time / 100), -1)::INT AS hour,
    CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        THEN flight_date::TIMESTAMP + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) END AS sched_local,
    nullif(upper(regexp_replace(tail_num, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), '') AS tail_std,
    op_unique_carrier AS carrier,
    coalesce(arr_delay > 30, false) AS delayed
FROM (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(fl_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(fl_date, ' '), '%Y-%m-%d')
            WHEN regexp_full_match(upper(trim(fl_date, ' ')), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M')
                THEN try_strptime(split_part(trim(fl_date, ' '), ' ', 1), '%m/%d/%Y')
        END::DATE AS flight_date
    FROM flight_logs
)
