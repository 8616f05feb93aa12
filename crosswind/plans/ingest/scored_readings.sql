-- uses: valid_readings
SELECT *,
    coalesce(wind_ms_tenths >= 155 OR precip_1hr_mm_tenths > 0 OR sky_cover_code >= 8, false)::INT AS wx_score,
    coalesce(wind_ms_tenths > 30 OR precip_1hr_mm_tenths > 0 OR sky_cover_code >= 8, false)::INT AS legacy_score
FROM valid_readings
