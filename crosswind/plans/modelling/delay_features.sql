-- uses: flagged_with_aircraft
SELECT row_ord, CASE WHEN flight_date < DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split,
    carrier, origin, dest, isodow(flight_date)::INT AS weekday, hour, manufacturer, model,
    origin_score, dest_score, wind_kt, precip_1hr_mm_tenths,
    CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN avg(delayed::INT) OVER (
        PARTITION BY origin, dest ORDER BY flight_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) END AS route_delay_rate,
    delayed
FROM flagged_with_aircraft
