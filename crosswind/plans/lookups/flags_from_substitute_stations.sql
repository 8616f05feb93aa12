-- uses: flagged_flights, nearest_reporting_station
WITH borrowed AS (
    SELECT airport, flight_date AS day, hour, max(wx_score) AS score
    FROM nearest_reporting_station JOIN scored_readings USING (usaf, wban)
    GROUP BY ALL
)
SELECT row_ord, flight_date,
    coalesce(f.origin_score, o.score) AS origin_score, coalesce(f.dest_score, d.score) AS dest_score,
    bad_wx_flag AS old_flag, greatest(bad_wx_flag, o.score, d.score) AS new_flag,
    near_origin.distance_km AS origin_km, near_dest.distance_km AS dest_km
FROM flagged_flights f
LEFT JOIN nearest_reporting_station near_origin ON near_origin.airport = origin
LEFT JOIN nearest_reporting_station near_dest ON near_dest.airport = dest
LEFT JOIN borrowed o ON o.airport = origin AND o.day = flight_date AND o.hour = f.hour
LEFT JOIN borrowed d ON d.airport = dest AND d.day = flight_date AND d.hour = f.hour
WHERE o.score IS NOT NULL OR d.score IS NOT NULL
