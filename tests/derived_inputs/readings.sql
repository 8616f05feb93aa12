SELECT 720000 + event_id % 25 AS usaf, 3000 + event_id % 25 AS wban,
       year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
       event_id % 301 - 100 AS temp_c_tenths, event_id % 301 - 130 AS dewpt_c_tenths,
       10000 + event_id % 299 AS slp_hpa_tenths, event_id % 36 * 10 AS wind_dir_deg,
       CASE WHEN event_id % 19 = 0 THEN -9999
            ELSE CAST(floor(value) AS BIGINT) END AS wind_speed_kt,
       CASE WHEN event_id % 13 = 0 THEN -9999 WHEN event_id % 31 = 0 THEN 8
            ELSE event_id % 8 END AS sky_cover_code,
       CASE WHEN event_id % 11 = 0 THEN -9999
            WHEN event_type = 'error' THEN event_id % 3 - 1 ELSE 0 END AS precip_1hr_mm_tenths,
       -9999 AS precip_6hr_mm_tenths
FROM (SELECT *, row_number() OVER (PARTITION BY event_id % 25, CAST(ts AS DATE), hour(ts)
                                   ORDER BY event_id) AS rn FROM events) e
WHERE rn = 1 AND event_id % 25 <> 20
