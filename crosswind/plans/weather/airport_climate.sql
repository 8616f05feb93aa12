-- uses: airport_readings
WITH hours AS (
    SELECT station, month, ts_utc, max(wind_kt) AS wind, max(precip_1hr_mm_tenths) AS precip,
        max(sky_cover_code) AS sky, max(temp_c_tenths) AS temperature
    FROM airport_readings GROUP BY ALL
)
SELECT station, month, count(*) AS hours,
    count(*) FILTER (wind > 30) AS windy_hours, count(*) FILTER (precip > 0) AS wet_hours,
    count(*) FILTER (sky >= 8) AS overcast_hours, count(*) FILTER (wind > 30 OR precip > 0 OR sky >= 8) AS bad_hours,
    avg(temperature) / 10 AS mean_temp_c, max(wind) AS max_wind_kt,
    sum(CASE WHEN precip < 0 THEN 0 ELSE precip END) / 10 AS precip_mm
FROM hours
GROUP BY station, month
