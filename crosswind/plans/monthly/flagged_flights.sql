-- uses: matched_readings
WITH scores AS (
    SELECT row_ord,
        max(wx_score) FILTER (flight_end = 'origin') AS origin_score,
        max(wx_score) FILTER (flight_end = 'dest') AS dest_score,
        coalesce(max(wx_score), 0) AS bad_wx_flag,
        coalesce(max(legacy_score), 0) AS legacy_flag,
        max(wind_kt) AS wind_kt, max(precip_1hr_mm_tenths) AS precip_1hr_mm_tenths, max(sky_cover_code) AS sky_cover_code
    FROM matched_readings
    GROUP BY row_ord
)
SELECT * FROM keyed_flights JOIN scores USING (row_ord)
