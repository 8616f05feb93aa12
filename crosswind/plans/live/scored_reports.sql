SELECT DISTINCT *, sent_at <= observed_at + INTERVAL 2 HOUR AS timely,
    coalesce(wind_ms_tenths >= 155 OR precip_1hr_mm_tenths > 0 OR sky_cover_code >= 8, false)::INT AS wx_score
FROM weather_feed
WHERE station_key IS NOT NULL AND observed_at IS NOT NULL
