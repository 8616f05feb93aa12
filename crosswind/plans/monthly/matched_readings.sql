-- uses: flight_ends, airport_readings
SELECT f.*, r.wx_score, r.legacy_score, r.wind_kt, r.precip_1hr_mm_tenths, r.sky_cover_code, r.temp_c_tenths
FROM flight_ends f
LEFT JOIN airport_readings r ON r.station = f.airport AND r.flight_date = f.flight_date AND r.hour = f.hour
WHERE f.flight_date IS NOT NULL
