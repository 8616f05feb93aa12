-- uses: matched_readings
WITH pairs AS (
    SELECT origin, dep_delay,
        unnest(['wind_kt', 'precip_1hr_mm_tenths', 'sky_cover_code', 'temp_c_tenths']) AS measure,
        unnest([max(wind_kt), max(precip_1hr_mm_tenths), max(sky_cover_code), max(temp_c_tenths)]) AS value
    FROM matched_readings
    WHERE flight_end = 'origin' AND dep_delay IS NOT NULL
    GROUP BY row_ord, origin, dep_delay
)
SELECT origin, measure, count(*) AS pairs,
    CASE WHEN min(value) < max(value) AND min(dep_delay) < max(dep_delay) THEN corr(dep_delay, value) END AS correlation,
    CASE WHEN min(value) < max(value) THEN regr_slope(dep_delay, value) END AS slope
FROM pairs
WHERE value IS NOT NULL
GROUP BY origin, measure
