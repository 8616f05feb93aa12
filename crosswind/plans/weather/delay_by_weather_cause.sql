-- uses: flagged_flights
SELECT coalesce(wind_kt > 30, false) AS windy, coalesce(precip_1hr_mm_tenths > 0, false) AS wet,
    coalesce(sky_cover_code >= 8, false) AS overcast,
    count(*) AS flights, count(*) FILTER (delayed) AS delayed_flights,
    count(*) FILTER (dep_time IS NULL) AS cancelled_flights, avg(arr_delay) AS mean_arr_delay
FROM flagged_flights
GROUP BY ALL
