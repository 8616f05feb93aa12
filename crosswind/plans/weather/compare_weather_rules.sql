-- uses: flagged_flights
SELECT bad_wx_flag AS current_flag, legacy_flag,
    coalesce(wind_kt >= 25 OR precip_1hr_mm_tenths > 0, false)::INT AS documented_flag,
    count(*) AS flights, count(*) FILTER (delayed) AS delayed_flights
FROM flagged_flights
GROUP BY ALL
